WITH obs AS (
  SELECT upper(trim(craft, ' ')) AS craft, "timestamp" AS t
  FROM position_bronze WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL
),
flagged AS (
  SELECT craft, t,
         CASE WHEN lag(t) OVER (PARTITION BY craft ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY craft ORDER BY t) > 1800 THEN 1 ELSE 0 END AS start
  FROM obs
),
numbered AS (
  SELECT craft, t, sum(start) OVER (PARTITION BY craft ORDER BY t ROWS UNBOUNDED PRECEDING) AS s
  FROM flagged
)
SELECT craft, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end,
       count(*) AS observations, max(t) - min(t) AS seconds
FROM numbered GROUP BY craft, s
