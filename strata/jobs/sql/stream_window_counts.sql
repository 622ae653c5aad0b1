-- Messages per topic, raw key text and 10-minute window of message time.
WITH m AS (
  SELECT topic, decode(key) AS craft, "timestamp" FROM topic_messages
  UNION ALL SELECT topic, decode(key), "timestamp" FROM topic_avro_messages
)
SELECT topic, craft, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp") + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages
FROM m GROUP BY 1, 2, 3, 4
