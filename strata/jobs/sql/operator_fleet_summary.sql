WITH reg AS (@REGISTRY@),
seen AS (SELECT craft, count(*) AS n FROM position_silver WHERE craft IS NOT NULL GROUP BY craft)
SELECT r.operator, count(*) AS crafts,
       count(*) FILTER (WHERE r.active) AS active_crafts,
       count(s.n) AS observed_crafts,
       coalesce(sum(s.n), 0) AS positions
FROM reg r LEFT JOIN seen s ON s.craft = r.craft
GROUP BY r.operator
