-- How rebuys split across hierarchy levels, and how many changed group.
WITH f AS ($winback_flags),
s AS (
    SELECT CAST(coalesce(SUM(rebuy_flag), 0) AS BIGINT) AS rebuys, coalesce(SUM(group_flag), 0) AS g,
           coalesce(SUM(subline_flag), 0) AS s, coalesce(SUM(line_flag), 0) AS l, coalesce(SUM(version_flag), 0) AS v
    FROM f
)
SELECT rebuys,
       CASE WHEN rebuys <> 0 THEN CAST(g AS DOUBLE) / rebuys END AS group_share,
       CASE WHEN rebuys <> 0 THEN CAST(s AS DOUBLE) / rebuys END AS subline_share,
       CASE WHEN rebuys <> 0 THEN CAST(l AS DOUBLE) / rebuys END AS line_share,
       CASE WHEN rebuys <> 0 THEN CAST(v AS DOUBLE) / rebuys END AS version_share,
       CAST(rebuys - g AS BIGINT) AS switched_group
FROM s
