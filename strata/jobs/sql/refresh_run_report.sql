-- Stage counts of one contract 1 refresh.
WITH mark AS (SELECT max(watermark_value) AS m FROM load_marks WHERE contract_id = '1'),
scan AS (SELECT * FROM position_bronze WHERE ingested_at > (SELECT m FROM mark)),
@BATCH@,
matched AS (
  SELECT count(*) AS n FROM batch b
  WHERE EXISTS (SELECT 1 FROM position_silver s WHERE s.craft = b.craft AND s."timestamp" = b."timestamp")
)
SELECT (SELECT count(*) FROM scan) AS scanned,
       (SELECT count(*) FROM scan) - (SELECT count(*) FROM deduped) AS deduplicated,
       (SELECT count(*) FROM deduped) - (SELECT count(*) FROM kept) AS dropped_null,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM batch) AS recleaned,
       (SELECT n FROM matched) AS updated,
       (SELECT count(*) FROM batch) - (SELECT n FROM matched) AS inserted,
       coalesce((SELECT max(ingested_at) FROM scan), (SELECT m FROM mark)) AS new_mark
