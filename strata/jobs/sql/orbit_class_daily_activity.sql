WITH reg AS (@REGISTRY@)
SELECT r.orbit_class, CAST(to_timestamp(s."timestamp") AS DATE) AS day,
       count(DISTINCT s.craft) AS crafts, count(*) AS positions
FROM position_silver s LEFT JOIN reg r ON r.craft = s.craft
WHERE s.craft IS NOT NULL AND s."timestamp" IS NOT NULL
GROUP BY 1, 2
