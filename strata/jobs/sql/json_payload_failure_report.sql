-- Fit of each JSON message value to the spec's payload schema.
WITH m AS (SELECT value, TRY(decode(value)) AS txt FROM topic_messages),
j AS (
  SELECT value, txt,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
  FROM m
),
c AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty_value'
         WHEN doc IS NULL THEN 'invalid_json'
         WHEN coalesce(json_type(doc, '$.craft') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(doc, '$.seq') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
           OR coalesce(json_type(doc, '$.observed_at') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(doc, '$.lat') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
           OR coalesce(json_type(doc, '$.lon') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
           OR coalesce(json_type(doc, '$.alt_km') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
           OR coalesce(json_type(doc, '$.status') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(doc, '$.meta') NOT IN ('OBJECT', 'NULL'), false)
           OR coalesce(json_type(doc, '$.meta.station') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(doc, '$.meta.fw') NOT IN ('VARCHAR', 'NULL'), false)
           THEN 'type_mismatch'
         ELSE 'fits' END AS outcome
  FROM j
)
SELECT outcome, count(*) AS messages FROM c GROUP BY outcome
