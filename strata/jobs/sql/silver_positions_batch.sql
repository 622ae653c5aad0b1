-- Shared body of contract 1's silver loads: typed rows of the scan, latest per
-- key, rows with all required columns null dropped, cleaned, keys resolved
-- again after cleaning. `scan` must be defined by the including query.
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
),
deduped AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY craft, "timestamp"
          ORDER BY ingested_at DESC NULLS LAST, latitude DESC NULLS LAST,
                   longitude DESC NULLS LAST, message DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM deduped
  WHERE NOT (craft IS NULL AND "timestamp" IS NULL AND ingested_at IS NULL)
),
cleaned AS (
  SELECT upper(trim(craft, ' ')) AS craft, "timestamp", latitude, longitude,
         trim(lower(replace(message, 'İ', 'i' || chr(775))), ' ') AS message, ingested_at
  FROM kept
),
batch AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY craft, "timestamp"
          ORDER BY ingested_at DESC NULLS LAST, latitude DESC NULLS LAST,
                   longitude DESC NULLS LAST, message DESC NULLS LAST) = 1
)
