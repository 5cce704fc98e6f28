-- Payloads that yield no records: unreadable bodies, unknown sources and bodies without their envelope.
WITH p AS (
    SELECT payload_id, source, url, body, json_valid(body) AS ok,
           CASE source WHEN 'nih' THEN '$.results' WHEN 'rwjf' THEN '$.results' WHEN 'czi' THEN '$.grants[0]'
                       WHEN 'knight' THEN '$' WHEN 'nasa' THEN '$.hits.hits'
                       WHEN 'mellon' THEN '$.data.grantSearch.entities' WHEN 'kress' THEN '$.Datatable.aaData'
           END AS path
    FROM payloads
),
judged AS (
    SELECT payload_id, source, url,
           CASE WHEN NOT ok THEN 'unparsable'
                WHEN path IS NULL THEN 'unknown_source'
                WHEN json_type(body, path) = 'ARRAY' THEN NULL
                WHEN source = 'mellon' AND json_type(body, '$.data.grantDetails.grant') IS NOT NULL
                     AND json_type(body, '$.data.grantDetails.grant') <> 'NULL' THEN NULL
                ELSE 'no_envelope' END AS reason
    FROM p
)
SELECT payload_id, source, url, reason FROM judged WHERE reason IS NOT NULL
