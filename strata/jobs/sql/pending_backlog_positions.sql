WITH mark AS (SELECT watermark_value AS m FROM load_marks WHERE contract_id = '1')
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS rows,
       count(DISTINCT (upper(trim(craft, ' ')), "timestamp")) AS keys,
       max(ingested_at) AS newest
FROM position_bronze
WHERE ingested_at > (SELECT m FROM mark)
GROUP BY 1
