WITH s AS (
  SELECT 'position_bronze' AS source, craft FROM position_bronze
  UNION ALL SELECT 'topic_messages', decode(key) FROM topic_messages
  UNION ALL SELECT 'topic_avro_messages', decode(key) FROM topic_avro_messages
),
c AS (SELECT source, craft, count(*) AS rows FROM s GROUP BY 1, 2),
t AS (SELECT source, sum(rows) AS total FROM c GROUP BY 1)
SELECT c.source, c.craft, c.rows, c.rows / t.total AS share
FROM c JOIN t ON t.source = c.source
WHERE c.rows / t.total >= 0.01
