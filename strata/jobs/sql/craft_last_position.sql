WITH reg AS (@REGISTRY@),
last AS (
  SELECT * FROM position_silver
  WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY craft ORDER BY "timestamp" DESC, ingested_at DESC NULLS LAST,
          latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
)
SELECT l.craft, to_timestamp(l."timestamp") AS seen_at, l.latitude, l.longitude,
       r.name, r.operator, r.orbit_class
FROM last l LEFT JOIN reg r ON r.craft = l.craft
