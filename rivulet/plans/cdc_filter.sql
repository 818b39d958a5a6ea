-- Changes of database shop and tables shop.order_info and shop.user_info.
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
)
SELECT seq, database, table_name, operation
FROM changes
WHERE database IN ('shop') AND database || '.' || table_name IN ('shop.order_info', 'shop.user_info')
