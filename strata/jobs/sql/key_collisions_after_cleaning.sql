WITH raw AS (
  SELECT craft AS raw_craft, upper(trim(craft, ' ')) AS cleaned_craft, "timestamp"
  FROM position_bronze WHERE craft IS NOT NULL
),
per_raw AS (SELECT cleaned_craft, raw_craft, count(*) AS rows FROM raw GROUP BY 1, 2),
colliding AS (SELECT cleaned_craft FROM per_raw GROUP BY 1 HAVING count(*) >= 2),
keyset AS (SELECT DISTINCT cleaned_craft, raw_craft, "timestamp" FROM raw WHERE "timestamp" IS NOT NULL),
shared AS (SELECT cleaned_craft, "timestamp" FROM keyset GROUP BY 1, 2 HAVING count(*) >= 2),
keys AS (
  SELECT k.raw_craft, count(*) AS keys FROM keyset k
  JOIN shared s ON s.cleaned_craft = k.cleaned_craft AND s."timestamp" = k."timestamp"
  GROUP BY 1
)
SELECT p.cleaned_craft, p.raw_craft, p.rows, coalesce(k.keys, 0) AS keys
FROM per_raw p JOIN colliding c ON c.cleaned_craft = p.cleaned_craft
LEFT JOIN keys k ON k.raw_craft = p.raw_craft
