WITH ids AS (SELECT contract_id FROM data_contracts UNION SELECT contract_id FROM load_marks),
above1 AS (
  SELECT count(*) AS n FROM position_bronze
  WHERE ingested_at > (SELECT watermark_value FROM load_marks WHERE contract_id = '1')
     OR (SELECT count(*) FROM load_marks WHERE contract_id = '1') = 0
),
above5 AS (
  SELECT count(*) AS n FROM craft_registry
  WHERE updated_at > (SELECT watermark_value FROM load_marks WHERE contract_id = '5')
     OR (SELECT count(*) FROM load_marks WHERE contract_id = '5') = 0
)
SELECT i.contract_id,
       c.contract_id IS NOT NULL AS has_contract,
       m.contract_id IS NOT NULL AS has_mark,
       m.watermark_value AS mark,
       m.destination_table AS recorded_destination,
       c.destination_table AS contract_destination,
       CASE WHEN m.destination_table IS NULL OR c.destination_table IS NULL THEN NULL
            ELSE m.destination_table = c.destination_table END AS destination_matches,
       CASE WHEN c.source_table = 'bronze_positions' THEN (SELECT n FROM above1)
            WHEN c.source_table = 'craft_registry' THEN (SELECT n FROM above5) END AS rows_above_mark
FROM ids i
LEFT JOIN data_contracts c ON c.contract_id = i.contract_id
LEFT JOIN load_marks m ON m.contract_id = i.contract_id
