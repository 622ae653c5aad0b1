WITH d AS (
  SELECT CAST(to_timestamp("timestamp") AS DATE) AS day,
         (epoch_us(ingested_at) - "timestamp" * 1000000) / 1e6 AS delay
  FROM position_bronze WHERE "timestamp" IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share,
       max(delay) AS max_delay_seconds
FROM d GROUP BY day
