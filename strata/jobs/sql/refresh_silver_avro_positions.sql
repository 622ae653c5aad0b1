-- Contract 3 over the decoded Avro topic (`avro_rows`, supplied to engines
-- without Avro support): latest per (craft, ts), status lower-cased;
-- write_date left out.
WITH d AS (
  SELECT * FROM avro_rows
  QUALIFY row_number() OVER (PARTITION BY craft, ts ORDER BY ts DESC NULLS LAST,
          kafka_timestamp DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
          status DESC NULLS LAST, alt_km DESC NULLS LAST) = 1
)
SELECT craft, ts, lat, lon, lower(status) AS status, alt_km, tags, kafka_timestamp
FROM d
WHERE NOT (craft IS NULL AND ts IS NULL AND kafka_timestamp IS NULL)
