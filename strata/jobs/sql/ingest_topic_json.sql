-- Envelope columns, then each payload field of the spec's JSON schema; a field
-- whose JSON value is of another type is null, bad JSON gives null fields.
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                 THEN decode(value) END AS j
  FROM topic_messages
)
SELECT "timestamp" AS kafka_timestamp, topic, "partition", "offset",
       CASE WHEN json_type(j, '$.craft') = 'VARCHAR' THEN json_extract_string(j, '$.craft')
            WHEN json_type(j, '$.craft') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.craft')::VARCHAR END AS craft,
       CASE WHEN json_type(j, '$.seq') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.seq')::BIGINT END AS seq,
       CASE WHEN json_type(j, '$.observed_at') = 'VARCHAR' THEN json_extract_string(j, '$.observed_at') END AS observed_at,
       CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.lat')::DOUBLE END AS lat,
       CASE WHEN json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.lon')::DOUBLE END AS lon,
       CASE WHEN json_type(j, '$.alt_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.alt_km')::DOUBLE END AS alt_km,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN json_type(j, '$.meta') = 'OBJECT' THEN struct_pack(
              station := json_extract_string(j, '$.meta.station'),
              fw := json_extract_string(j, '$.meta.fw')) END AS meta
FROM m
