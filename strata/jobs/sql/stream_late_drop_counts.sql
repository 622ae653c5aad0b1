-- Per cleaned craft and 10-minute window of observation time: messages that
-- reached the topic within an hour of observation, and those that did not.
WITH m AS (
  SELECT upper(trim(craft, ' ')) AS craft, TRY_CAST(observed_at AS TIMESTAMPTZ) AS obs, kafka_timestamp
  FROM (@TOPIC_JSON@)
),
r AS (
  SELECT craft, obs, epoch_us(kafka_timestamp) - epoch_us(obs) > 3600000000 AS late
  FROM m WHERE craft IS NOT NULL AND obs IS NOT NULL
)
SELECT craft, time_bucket(INTERVAL 10 MINUTE, obs) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, obs) + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (WHERE NOT late) AS messages,
       count(*) FILTER (WHERE late) AS dropped_late
FROM r GROUP BY 1, 2, 3
