-- Current orders per status after all changes.
WITH parsed AS (
    SELECT seq, topic, msg_key, value, captured_at,
           string_split(topic, '.') AS parts,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.op') END AS op,
           CASE WHEN json_valid(value) THEN json_extract_string(value, '$.source.snapshot') END AS snapshot
    FROM binlog_feed
    WHERE value IS NOT NULL
),
changes AS (
    SELECT seq, topic, msg_key, value, captured_at, snapshot, op,
           parts[1] AS server, parts[2] AS database, parts[3] AS table_name,
           CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' END AS operation
    FROM parsed
    WHERE len(parts) >= 3 AND op IN ('c', 'u', 'd', 'r')
),
keyed AS (
    SELECT seq, operation, value,
           TRY_CAST(json_extract_string(value, CASE WHEN operation = 'delete' THEN '$.before.id' ELSE '$.after.id' END) AS BIGINT) AS id
    FROM changes
    WHERE database = 'shop' AND table_name = 'order_info'
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
    FROM keyed
    WHERE id IS NOT NULL
)
SELECT json_extract_string(value, '$.after.order_status') AS order_status, count(*) AS orders
FROM latest
WHERE rn = 1 AND operation <> 'delete'
GROUP BY 1
