-- Project records added per day of date_added over [first day, last day + 1), zero days included.
WITH nih_pages AS (
    SELECT payload_id, url, fetched_at, body FROM payloads WHERE source = 'nih' AND json_valid(body)
),
nih_recs AS (
    SELECT payload_id, url, fetched_at, rec, pos,
           TRY_CAST(json_extract_string(rec, '$.appl_id') AS BIGINT) AS appl_id
    FROM (
        SELECT payload_id, url, fetched_at,
               unnest(json_extract(body, '$.results[*]')) AS rec,
               unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
        FROM nih_pages WHERE json_type(body, '$.results') = 'ARRAY')
),
api AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY appl_id ORDER BY fetched_at DESC, payload_id DESC, pos) AS rn
        FROM nih_recs WHERE appl_id IS NOT NULL)
    WHERE rn = 1
),
d AS (SELECT CAST(substr(json_extract_string(rec, '$.date_added'), 1, 10) AS DATE) AS day FROM api),
c AS (SELECT day, count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY day),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY))
                AS DATE) AS day
    FROM c
)
SELECT days.day, coalesce(c.n, 0) AS n, coalesce(c.n, 0) > 14999 AS over_cap
FROM days LEFT JOIN c USING (day)
