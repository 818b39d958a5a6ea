-- Messages with an earlier identical message (topic, key with nulls equal, text).
WITH live AS (SELECT seq, topic, msg_key, value FROM binlog_feed WHERE value IS NOT NULL),
first AS (SELECT topic, msg_key, value, min(seq) AS first_seq FROM live GROUP BY topic, msg_key, value)
SELECT l.seq, f.first_seq, l.topic
FROM live l
JOIN first f ON l.topic = f.topic AND l.msg_key IS NOT DISTINCT FROM f.msg_key AND l.value = f.value
WHERE l.seq > f.first_seq
