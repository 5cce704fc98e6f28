-- Per day of additions: latest fetch per page url, unreadable pages, declared totals and records received.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM payloads WHERE source = 'nih')
    WHERE rn = 1
),
pages AS (
    SELECT CAST(regexp_extract(url, 'date_added=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day,
           json_valid(body) AS ok,
           CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.meta.total') AS BIGINT) END AS declared,
           CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.results'), 0) END AS received
    FROM latest
)
SELECT day, count(*) AS n_pages, count(*) FILTER (WHERE NOT ok) AS n_bad,
       min(declared) AS declared_min, max(declared) AS declared_max,
       CAST(coalesce(sum(received), 0) AS BIGINT) AS received,
       coalesce(count(*) FILTER (WHERE NOT ok) = 0 AND min(declared) = max(declared)
                AND max(declared) = coalesce(sum(received), 0), false) AS complete
FROM pages
GROUP BY day
