-- Positions with the craft's registry version in force at the observation second.
SELECT s.craft, s."timestamp", s.latitude, s.longitude, v.name, v.operator, v.orbit_class, v.valid_from
FROM (SELECT *, row_number() OVER () AS n FROM position_silver) s
LEFT JOIN (
  SELECT p.n, r.display_name AS name, trim(r.operator, ' ') AS operator,
         upper(trim(r.orbit_class, ' ')) AS orbit_class, r.updated_at AS valid_from
  FROM (SELECT *, row_number() OVER () AS n FROM position_silver) p
  JOIN craft_registry r ON r.craft = p.craft AND epoch_us(r.updated_at) <= p."timestamp"::HUGEINT * 1000000
  QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY r.updated_at DESC, r.display_name DESC NULLS LAST,
          r.operator DESC NULLS LAST, r.orbit_class DESC NULLS LAST) = 1
) v ON v.n = s.n
