-- Unbroken stretches of a status per craft, over contract 2's silver rows.
WITH silver AS (@TOPIC_SILVER@),
ordered AS (
  SELECT craft, seq, observed_at, status,
         status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM silver
  WHERE craft IS NOT NULL AND seq IS NOT NULL AND observed_at IS NOT NULL AND status IS NOT NULL
  WINDOW w AS (PARTITION BY craft ORDER BY observed_at, seq)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY craft ORDER BY observed_at, seq) AS stretch FROM ordered
),
stretches AS (
  SELECT craft, stretch, arg_min(seq, (observed_at, seq)) AS first_seq, any_value(status) AS status,
         min(observed_at) AS valid_from, count(*) AS messages
  FROM numbered GROUP BY craft, stretch
)
SELECT craft, first_seq, status, valid_from,
       lead(valid_from) OVER (PARTITION BY craft ORDER BY stretch) AS valid_to, messages
FROM stretches
