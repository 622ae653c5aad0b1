-- Contract 1's casting columns: the two coordinates are text cast to double;
-- the other columns already hold their contract type and never fail.
WITH v AS (
  SELECT craft, "timestamp", ingested_at, position.latitude AS lat, position.longitude AS lon,
         (position.latitude IS NOT NULL AND NOT (
            regexp_full_match(trim(position.latitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR regexp_full_match(lower(trim(position.latitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)'))) AS lat_bad,
         (position.longitude IS NOT NULL AND NOT (
            regexp_full_match(trim(position.longitude, E' \t\n\x0b\f\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            OR regexp_full_match(lower(trim(position.longitude, E' \t\n\x0b\f\r')), 'nan|[+-]?(inf|infinity)'))) AS lon_bad
  FROM position_bronze
)
SELECT 'craft' AS destination_column, 'string' AS target_type, 0 AS failures,
       count(*) FILTER (WHERE craft IS NULL) AS null_values, NULL AS example FROM v
UNION ALL
SELECT 'timestamp', 'bigint', 0, count(*) FILTER (WHERE "timestamp" IS NULL), NULL FROM v
UNION ALL
SELECT 'latitude', 'double', count(*) FILTER (WHERE lat_bad), count(*) FILTER (WHERE lat IS NULL),
       min(lat) FILTER (WHERE lat_bad) FROM v
UNION ALL
SELECT 'longitude', 'double', count(*) FILTER (WHERE lon_bad), count(*) FILTER (WHERE lon IS NULL),
       min(lon) FILTER (WHERE lon_bad) FROM v
UNION ALL
SELECT 'ingested_at', 'timestamp', 0, count(*) FILTER (WHERE ingested_at IS NULL), NULL FROM v
