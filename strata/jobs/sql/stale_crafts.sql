WITH reg AS (@REGISTRY@),
obs AS (SELECT craft, "timestamp" FROM position_silver WHERE craft IS NOT NULL AND "timestamp" IS NOT NULL),
now AS (SELECT max("timestamp") AS n FROM obs),
last AS (SELECT craft, max("timestamp") AS l FROM obs GROUP BY craft)
SELECT r.craft, to_timestamp(l.l) AS last_seen, (SELECT n FROM now) - l.l AS silent_seconds
FROM reg r LEFT JOIN last l ON l.craft = r.craft
WHERE r.active AND (l.l IS NULL OR (SELECT n FROM now) - l.l > 86400)
