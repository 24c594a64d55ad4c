-- First ticket id after a line comment, else after a block comment.
SELECT dataset, run_ts,
       coalesce(nullif(regexp_extract(error, '(?i)--\s*jira:\s*([a-z]+-[0-9]+)', 1), ''),
                nullif(regexp_extract(error, '(?i)/\*\s*jira:\s*([a-z]+-[0-9]+)', 1), '')) AS tag
FROM run_log
