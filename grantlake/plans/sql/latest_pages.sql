-- The latest fetch of each landed page url, and whether its html is empty.
SELECT page_id, source, url, fetched_at, (html IS NULL OR html = '') AS empty FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM grant_pages)
WHERE rn = 1
