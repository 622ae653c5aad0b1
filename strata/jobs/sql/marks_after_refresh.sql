-- The mark table after contract 1's refresh: its mark moves to the greatest
-- ingested_at above the old mark, if any.
WITH old AS (SELECT watermark_value AS m FROM load_marks WHERE contract_id = '1'),
hi AS (SELECT max(ingested_at) AS h FROM position_bronze WHERE ingested_at > (SELECT m FROM old))
SELECT destination_table, contract_id, watermark_column,
       CASE WHEN contract_id = '1' THEN coalesce((SELECT h FROM hi), watermark_value)
            ELSE watermark_value END AS watermark_value
FROM load_marks
