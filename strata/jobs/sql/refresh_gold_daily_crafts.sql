-- The daily craft report over refreshed silver; refreshed marks the craft days of the load's batch.
WITH silver AS (@REFRESHED@),
mark AS (SELECT max(watermark_value) AS m FROM load_marks WHERE contract_id = '1'),
scan AS (SELECT * FROM position_bronze WHERE ingested_at > (SELECT m FROM mark)),
@BATCH@,
touched AS (SELECT DISTINCT craft, CAST(to_timestamp("timestamp") AS DATE) AS day FROM batch)
SELECT s.craft, CAST(to_timestamp(s."timestamp") AS DATE) AS day,
       count(*) AS positions,
       to_timestamp(min(s."timestamp")) AS first_seen,
       to_timestamp(max(s."timestamp")) AS last_seen,
       count(*) FILTER (WHERE message IS NOT NULL AND message <> 'success') AS non_success,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
       bool_or(t.craft IS NOT NULL) AS refreshed
FROM silver s LEFT JOIN touched t ON t.craft = s.craft AND t.day = CAST(to_timestamp(s."timestamp") AS DATE)
WHERE s.craft IS NOT NULL AND s."timestamp" IS NOT NULL
GROUP BY 1, 2
