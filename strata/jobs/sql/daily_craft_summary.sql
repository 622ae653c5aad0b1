SELECT craft, CAST(to_timestamp("timestamp") AS DATE) AS day,
       count(*) AS positions,
       to_timestamp(min("timestamp")) AS first_seen,
       to_timestamp(max("timestamp")) AS last_seen,
       count(*) FILTER (WHERE message IS NOT NULL AND message <> 'success') AS non_success,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates
FROM position_silver
WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
