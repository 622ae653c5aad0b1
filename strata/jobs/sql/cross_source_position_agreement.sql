-- Pairs of file-feed and JSON-topic positions for the same cleaned craft and
-- second, and how many agree within 0.001 degrees (longitude the short way).
WITH b AS (
  SELECT upper(trim(craft, ' ')) AS craft, "timestamp" AS second, latitude AS lat, longitude AS lon
  FROM (@TYPED@)
),
t AS (
  SELECT upper(trim(craft, ' ')) AS craft,
         CAST(floor(epoch_us(TRY_CAST(observed_at AS TIMESTAMPTZ)) / 1000000) AS BIGINT) AS second,
         lat, lon
  FROM (@TOPIC_JSON@)
),
p AS (
  SELECT abs(b.lat - t.lat) AS dlat,
         least(abs(b.lon - t.lon) % 360, 360 - abs(b.lon - t.lon) % 360) AS dlon
  FROM b JOIN t ON b.craft = t.craft AND b.second = t.second
  WHERE b.lat IS NOT NULL AND b.lon IS NOT NULL AND t.lat IS NOT NULL AND t.lon IS NOT NULL
)
SELECT count(*) AS pairs, count(*) FILTER (WHERE dlat <= 0.001 AND dlon <= 0.001) AS agreeing,
       max(dlat) AS max_lat_diff, max(dlon) AS max_lon_diff
FROM p
