-- Listed grant ids without a detail payload, with how many listing entities carry each.
WITH p AS (SELECT body FROM payloads WHERE source = 'mellon' AND json_valid(body)),
listed AS (
    SELECT json_extract_string(e, '$.data.id') AS id
    FROM (SELECT unnest(json_extract(body, '$.data.grantSearch.entities[*]')) AS e FROM p
          WHERE json_type(body, '$.data.grantSearch.entities') = 'ARRAY')
),
details AS (
    SELECT DISTINCT json_extract_string(body, '$.data.grantDetails.grant.id') AS id FROM p
)
SELECT id, count(*) AS n_listings FROM listed
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM details WHERE id IS NOT NULL)
GROUP BY id
