WITH m AS (SELECT * FROM topic_messages UNION ALL SELECT * FROM topic_avro_messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM m GROUP BY 1, 2
