-- Archived raw lines per UTC arrival day.
WITH split AS (
    SELECT received_at, url,
           split_part(url, '?', 1) AS path,
           CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END AS query
    FROM collector_hits
),
classified AS (
    SELECT received_at,
           strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS day,
           CASE
               WHEN path <> '/applog' THEN 'other_path'
               WHEN query IS NULL OR NOT regexp_matches(query, '(^|&)param(=|&|$)') THEN 'no_param'
               WHEN regexp_matches(regexp_extract(query, '(^|&)param=([^&]*)', 2), '%($|.$|[^0-9A-Fa-f]|.[^0-9A-Fa-f])') THEN 'bad_escape'
               ELSE 'logged'
           END AS outcome
    FROM split
)
SELECT day AS dt, count(*) AS lines
FROM classified
WHERE outcome = 'logged'
GROUP BY day
