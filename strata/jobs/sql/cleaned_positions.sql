-- Typed bronze rows after contract 1's quality procedures.
-- from message and craft, upper-case craft.
WITH scan AS (SELECT * FROM position_bronze),
typed AS (
  SELECT craft, "timestamp",
         CASE WHEN regexp_full_match(trim(position.latitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(trim(position.latitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)')
              THEN TRY_CAST(trim(position.latitude, E' \t\n\x0b\f\r') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(trim(position.longitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(trim(position.longitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)')
              THEN TRY_CAST(trim(position.longitude, E' \t\n\x0b\f\r') AS DOUBLE) END AS longitude,
         message, ingested_at
  FROM scan
)
SELECT upper(trim(craft, ' ')) AS craft, "timestamp", latitude, longitude,
       trim(lower(replace(message, 'İ', 'i' || chr(775))), ' ') AS message, ingested_at
FROM typed
