WITH s AS (
  SELECT 'position_bronze' AS source, ingested_at AS t, craft FROM position_bronze
  UNION ALL SELECT 'topic_messages', "timestamp", decode(key) FROM topic_messages
  UNION ALL SELECT 'topic_avro_messages', "timestamp", decode(key) FROM topic_avro_messages
)
SELECT source, date_trunc('hour', t) AS hour, count(*) AS rows, count(DISTINCT craft) AS distinct_crafts
FROM s WHERE t IS NOT NULL GROUP BY 1, 2
