-- One copy of each delivered session row with a session id.
SELECT DISTINCT * FROM sessions WHERE session_id IS NOT NULL
