-- Landed lines per source and day; a day of less than 128 MB of text fills one archive file.
WITH landed AS (
  SELECT 'position_landing' AS source, file_path, modified_at, body AS line FROM position_landing
  UNION ALL SELECT 'position_csv_lines', file_path, modified_at, line FROM position_csv_lines
  UNION ALL SELECT 'position_xml_lines', file_path, modified_at, line FROM position_xml_lines
)
SELECT source, CAST(modified_at AS DATE) AS day, count(DISTINCT file_path) AS files, count(*) AS lines,
       CAST(coalesce(sum(strlen(line)), 0) AS BIGINT) AS bytes, 1 AS archive_files
FROM landed GROUP BY 1, 2
