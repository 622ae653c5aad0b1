-- One position per cleaned craft and second from the file feed and both
-- topics; Avro topic first, then JSON topic, then the file feed, then the
-- later arrival and greater coordinates. `avro_rows` is the decoded Avro
-- topic (envelope plus fields), which SQL engines without Avro support must
-- be given.
WITH u AS (
  SELECT upper(trim(craft, ' ')) AS craft, "timestamp" AS second, latitude, longitude,
         'bronze_json' AS source, ingested_at AS arrival, 1 AS precedence
  FROM (@TYPED@)
  UNION ALL
  SELECT upper(trim(craft, ' ')), CAST(floor(epoch_us(TRY_CAST(observed_at AS TIMESTAMPTZ)) / 1000000) AS BIGINT),
         lat, lon, 'topic_json', kafka_timestamp, 2
  FROM (@TOPIC_JSON@)
  UNION ALL
  SELECT upper(trim(craft, ' ')), CAST(floor(epoch_us(ts) / 1000000) AS BIGINT), lat, lon, 'topic_avro',
         kafka_timestamp, 3
  FROM avro_rows
)
SELECT craft, second, latitude, longitude, source FROM u
WHERE craft IS NOT NULL AND second IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY craft, second ORDER BY precedence DESC, arrival DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
