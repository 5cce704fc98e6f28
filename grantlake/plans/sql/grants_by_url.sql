-- Grant-database records ordered by project website (nulls last), then Salesforce id.
WITH p AS (SELECT payload_id, fetched_at, body FROM payloads WHERE source = 'czi' AND json_valid(body)),
recs AS (
    SELECT payload_id, fetched_at, pos, json_extract(rec, '$.fields') AS f FROM (
        SELECT payload_id, fetched_at,
               unnest(json_extract(body, '$.grants[0][*]')) AS rec,
               unnest(range(CAST(json_array_length(body, '$.grants[0]') AS BIGINT))) AS pos
        FROM p WHERE json_type(body, '$.grants[0]') = 'ARRAY')
),
keyed AS (
    SELECT *, json_extract_string(f, '$."Opportunity Salesforce ID"') AS sf_id FROM recs
),
one AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sf_id ORDER BY fetched_at DESC, payload_id DESC, pos) AS rn
        FROM keyed WHERE sf_id IS NOT NULL)
    WHERE rn = 1
)
SELECT json_extract_string(f, '$."Project Website (Plain Text)"') AS project_website,
       json_extract_string(f, '$."Account Name"') AS account_name,
       json_extract_string(f, '$."Initiative & Program Text"') AS program_text,
       json_extract_string(f, '$."Grant Purpose"') AS grant_purpose,
       TRY_CAST(json_extract_string(f, '$.Amount') AS DOUBLE) AS amount,
       CAST(row_number() OVER (ORDER BY json_extract_string(f, '$."Project Website (Plain Text)"') ASC NULLS LAST,
                               sf_id ASC) AS INTEGER) AS rank
FROM one
