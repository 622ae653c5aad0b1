-- Contract 2 over the whole topic (its stored mark names a missing table, so
-- it is ignored); write_date left out.
WITH bronze AS (@TOPIC_JSON@),
typed AS (
  SELECT craft, seq, TRY_CAST(observed_at AS TIMESTAMPTZ) AS observed_at, lat, lon,
         CAST(alt_km AS FLOAT) AS alt_km, status, meta.station AS station, kafka_timestamp
  FROM bronze
),
deduped AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY craft, seq ORDER BY observed_at DESC NULLS LAST,
          kafka_timestamp DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
          alt_km DESC NULLS LAST, status DESC NULLS LAST, station DESC NULLS LAST) = 1
),
kept AS (
  SELECT * FROM deduped
  WHERE NOT (craft IS NULL AND seq IS NULL AND observed_at IS NULL AND kafka_timestamp IS NULL)
),
cleaned AS (
  SELECT upper(trim(craft, ' ')) AS craft, seq, observed_at, lat, lon, alt_km,
         upper(trim(status, ' ')) AS status, station, kafka_timestamp
  FROM kept
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY craft, seq ORDER BY observed_at DESC NULLS LAST,
        kafka_timestamp DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
        alt_km DESC NULLS LAST, status DESC NULLS LAST, station DESC NULLS LAST) = 1
