-- Newest version of each craft, operator trimmed, orbit class trimmed and upper-cased.
SELECT craft, display_name AS name, trim(operator, ' ') AS operator,
       upper(trim(orbit_class, ' ')) AS orbit_class, launched_on, active, updated_at
FROM craft_registry
QUALIFY row_number() OVER (PARTITION BY craft ORDER BY updated_at DESC NULLS LAST,
        display_name DESC NULLS LAST, operator DESC NULLS LAST, orbit_class DESC NULLS LAST) = 1
