WITH rows AS (
  SELECT craft, "timestamp", latitude, longitude FROM position_silver
  WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
  QUALIFY row_number() OVER (PARTITION BY craft, "timestamp" ORDER BY ingested_at DESC NULLS LAST) = 1
),
paired AS (
  SELECT craft, "timestamp",
         lag("timestamp") OVER w AS prev_timestamp,
         lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon,
         latitude, longitude
  FROM rows WINDOW w AS (PARTITION BY craft ORDER BY "timestamp")
),
measured AS (
  SELECT craft, "timestamp", prev_timestamp,
         2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin(radians(latitude - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2)))) AS km,
         "timestamp" - prev_timestamp AS seconds
  FROM paired WHERE prev_timestamp IS NOT NULL
)
SELECT craft, "timestamp", prev_timestamp, km, seconds, km / seconds AS speed_kms
FROM measured WHERE km / seconds > 12
