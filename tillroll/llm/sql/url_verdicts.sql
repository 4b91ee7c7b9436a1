WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
addresses AS (
    SELECT page_id, ${lowered_text} AS host, coalesce(path, '') AS path
    FROM (SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text,
                 regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
          FROM pages)),
winners AS (
    SELECT a.host, a.path, arg_max(r.host || r.path, len(r.host || r.path)) AS rule,
           arg_max(r.verdict, len(r.host || r.path)) AS verdict
    FROM addresses a
    JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    GROUP BY a.host, a.path)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN winners USING (host, path)
