-- Landing lines that hold one JSON object, as bronze position rows.
obj AS (
  SELECT file_path, body FROM position_landing
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
landed AS (
  SELECT CASE WHEN json_type(body, '$.craft') = 'VARCHAR' THEN json_extract_string(body, '$.craft')
              WHEN json_type(body, '$.craft') NOT IN ('NULL') THEN json_extract(body, '$.craft')::VARCHAR END AS craft,
         timezone('UTC', TRY_CAST(json_extract_string(body, '$.ingested_at') AS TIMESTAMP)) AS ingested_at,
         CASE WHEN json_type(body, '$.message') = 'VARCHAR' THEN json_extract_string(body, '$.message')
              WHEN json_type(body, '$.message') NOT IN ('NULL') THEN json_extract(body, '$.message')::VARCHAR END AS message,
         CASE WHEN json_type(body, '$.position') = 'OBJECT' THEN struct_pack(
                latitude := CASE WHEN json_type(body, '$.position.latitude') = 'VARCHAR' THEN json_extract_string(body, '$.position.latitude')
                                 WHEN json_type(body, '$.position.latitude') NOT IN ('NULL') THEN json_extract(body, '$.position.latitude')::VARCHAR END,
                longitude := CASE WHEN json_type(body, '$.position.longitude') = 'VARCHAR' THEN json_extract_string(body, '$.position.longitude')
                                  WHEN json_type(body, '$.position.longitude') NOT IN ('NULL') THEN json_extract(body, '$.position.longitude')::VARCHAR END)
              END AS position,
         CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.timestamp')::BIGINT
              WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(trim(json_extract_string(body, '$.timestamp'), E' \t\n\x0b\f\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(body, '$.timestamp'), E' \t\n\x0b\f\r') AS BIGINT) END AS "timestamp",
         file_path AS source_file
  FROM obj
)
