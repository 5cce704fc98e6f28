-- Grant pages listed in current sitemaps that never landed or changed after their last fetch.
WITH pages AS (SELECT * FROM grant_pages UNION ALL BY NAME SELECT * FROM site_pages),
sitemaps AS (
    SELECT html FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM pages)
    WHERE rn = 1 AND regexp_matches(html, '^\s*(<\?[^>]*\?>\s*)*<urlset')
),
entries AS (SELECT unnest(regexp_extract_all(html, '<url>.*?</url>', 0, 's')) AS entry FROM sitemaps),
listed AS (
    SELECT replace(regexp_extract(entry, '<loc>\s*(.*?)\s*</loc>', 1, 's'), '&amp;', '&') AS loc,
           max(TRY_CAST(left(regexp_extract(entry, '<lastmod>\s*(.*?)</lastmod>', 1, 's'), 10) AS DATE)) AS lastmod
    FROM entries GROUP BY loc
),
rules(host, pattern) AS (
    VALUES ('www.leadership-fund.example', '/grants/'), ('helm-trust.example', '/grants/'),
           ('hew-foundation.example', '/grants/'), ('www.macro-fund.example', '/grantee/'),
           ('gepris.research-de.example', '/projekt/')
),
landed AS (SELECT url AS loc, max(fetched_at) AS last_fetched FROM pages WHERE html <> '' GROUP BY url)
SELECT loc, CASE WHEN last_fetched IS NULL THEN 'new' ELSE 'updated' END AS reason, lastmod, last_fetched
FROM listed LEFT JOIN landed USING (loc)
WHERE EXISTS (FROM rules WHERE lower(regexp_extract(loc, '://([^/:?#]+)', 1)) = host AND regexp_matches(loc, pattern))
  AND (last_fetched IS NULL OR lastmod > CAST(last_fetched AS DATE))
