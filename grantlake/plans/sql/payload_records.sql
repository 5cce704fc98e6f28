-- One row per record of every parsable payload's envelope, the record as JSON text.
WITH p AS (SELECT payload_id, source, body FROM payloads WHERE json_valid(body)),
env AS (
    SELECT payload_id, source, body,
           CASE source WHEN 'nih' THEN '$.results' WHEN 'rwjf' THEN '$.results' WHEN 'czi' THEN '$.grants[0]'
                       WHEN 'knight' THEN '$' WHEN 'nasa' THEN '$.hits.hits'
                       WHEN 'mellon' THEN '$.data.grantSearch.entities' WHEN 'kress' THEN '$.Datatable.aaData'
           END AS path
    FROM p
),
arrays AS (
    SELECT payload_id, source, json_extract(body, path) AS arr FROM env
    WHERE path IS NOT NULL AND json_type(body, path) = 'ARRAY'
)
SELECT payload_id, source, CAST(unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS INTEGER) AS pos,
       CAST(unnest(json_extract(arr, '$[*]')) AS VARCHAR) AS record
FROM arrays
UNION ALL
SELECT payload_id, source, 0, CAST(json_extract(body, '$.data.grantDetails.grant') AS VARCHAR)
FROM p
WHERE source = 'mellon' AND json_type(body, '$.data.grantSearch.entities') IS DISTINCT FROM 'ARRAY'
  AND json_extract(body, '$.data.grantDetails.grant') IS NOT NULL
  AND json_type(body, '$.data.grantDetails.grant') <> 'NULL'
