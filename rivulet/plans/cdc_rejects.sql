-- Change messages that cannot become change rows: short topics, then unknown operations.
SELECT seq, topic,
       CASE WHEN len(string_split(topic, '.')) < 3 THEN 'short_topic' ELSE 'unknown_op' END AS reason
FROM binlog_feed
WHERE value IS NOT NULL
  AND (len(string_split(topic, '.')) < 3
       OR coalesce(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.op') END, '') NOT IN ('c', 'u', 'd', 'r'))
