WITH f AS (@RULES@),
n AS (SELECT count(*) AS total FROM position_bronze),
rep AS (SELECT sum(c - 1) AS failing FROM (SELECT count(*) AS c FROM position_bronze GROUP BY craft, ingested_at, message, position, "timestamp", source_file))
SELECT rule, failing, failing / (SELECT total FROM n) AS share FROM (
  SELECT 'craft_null' AS rule, count(*) FILTER (WHERE craft_null) AS failing FROM f
  UNION ALL SELECT 'craft_malformed', count(*) FILTER (WHERE craft_malformed) FROM f
  UNION ALL SELECT 'timestamp_null', count(*) FILTER (WHERE timestamp_null) FROM f
  UNION ALL SELECT 'ingested_at_null', count(*) FILTER (WHERE ingested_at_null) FROM f
  UNION ALL SELECT 'ingested_before_observed', count(*) FILTER (WHERE ingested_before_observed) FROM f
  UNION ALL SELECT 'position_null', count(*) FILTER (WHERE position_null) FROM f
  UNION ALL SELECT 'latitude_invalid', count(*) FILTER (WHERE latitude_invalid) FROM f
  UNION ALL SELECT 'longitude_invalid', count(*) FILTER (WHERE longitude_invalid) FROM f
  UNION ALL SELECT 'message_not_success', count(*) FILTER (WHERE message_not_success) FROM f
  UNION ALL SELECT 'exact_repeat', (SELECT coalesce(failing, 0) FROM rep)
)
