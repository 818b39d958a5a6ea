-- Line texts that arrived more than once.
SELECT min(seq) AS first_seq, count(*) AS copies, max(seq) AS last_seq, length(value) AS value_length
FROM raw_app_logs
GROUP BY value
HAVING count(*) >= 2
