SELECT body, count(DISTINCT file_path) AS files, count(*) AS occurrences, min(modified_at) AS first_modified
FROM position_landing
WHERE NOT regexp_full_match(coalesce(body, ''), '\s*')
GROUP BY body HAVING count(DISTINCT file_path) >= 2
