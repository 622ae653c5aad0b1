WITH m AS (SELECT * FROM topic_messages UNION ALL SELECT * FROM topic_avro_messages),
c AS (SELECT topic, key, value, count(*) AS n FROM m GROUP BY 1, 2, 3)
SELECT topic, sum(n) AS messages, count(*) AS distinct_messages, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS copied_pairs
FROM c GROUP BY topic
