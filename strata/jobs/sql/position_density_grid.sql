SELECT CAST(to_timestamp("timestamp") AS DATE) AS day,
       CAST(floor(latitude / 10) * 10 AS INTEGER) AS lat_cell,
       CAST(floor(longitude / 10) * 10 AS INTEGER) AS lon_cell,
       count(*) AS positions, count(DISTINCT craft) AS crafts
FROM position_silver
WHERE "timestamp" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY 1, 2, 3
