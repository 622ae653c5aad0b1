WITH s AS (
  SELECT craft, "timestamp", latitude, longitude, message, ingested_at FROM position_silver
  WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL
),
b AS (SELECT * FROM (@CLEANED@) WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL),
kc AS (SELECT craft, "timestamp", count(*) AS n FROM b GROUP BY 1, 2),
classified AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.craft = s.craft AND b."timestamp" = s."timestamp"
                            AND b.latitude IS NOT DISTINCT FROM s.latitude
                            AND b.longitude IS NOT DISTINCT FROM s.longitude
                            AND b.message IS NOT DISTINCT FROM s.message
                            AND b.ingested_at IS NOT DISTINCT FROM s.ingested_at) THEN 'same'
              WHEN kc.n IS NOT NULL THEN 'differs' ELSE 'absent' END AS status,
         s.craft, s."timestamp", kc.n
  FROM s LEFT JOIN kc ON kc.craft = s.craft AND kc."timestamp" = s."timestamp"
),
per_key AS (
  SELECT status, craft, "timestamp", count(*) AS rows, any_value(n) AS n FROM classified GROUP BY 1, 2, 3
)
SELECT status, sum(rows) AS rows, coalesce(sum(n), 0) AS bronze_rows FROM per_key GROUP BY status
