WITH urls AS (
    SELECT page_id, lower(coalesce(url, '')) AS lowered,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), patterns (pattern) AS (
    VALUES ('^spam^'), ('^casino^'), ('/wp-admin^'), ('/wp-login.php^'), ('/login^'),
        ('/cart/*^checkout^'), ('^add-to-cart='), ('^sessionid='), ('/download/*.exe^')
), by_site AS (
    SELECT page_id, s.host || s.path AS rule, verdict
    FROM urls u JOIN sites s ON ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, arg_max(pattern, (length(pattern), pattern)) AS pattern
    FROM urls JOIN patterns ON regexp_matches(lowered,
        replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '(\A|[^a-z0-9]|\z)'))
    WHERE page_id NOT IN (SELECT page_id FROM by_site)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
