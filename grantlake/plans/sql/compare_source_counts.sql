-- Bulk-file and API project counts per fiscal year, matched on the year.
WITH parsed AS (
    SELECT application_id, fy, batch_file, line_no, activity, funding_mechanism, admin_ic, org_name, org_city,
           org_state, org_zipcode, org_country, project_title,
           CAST(try_strptime(trim(award_notice_date), ['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS award_notice_date,
           CAST(try_strptime(trim(budget_start), ['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS budget_start,
           CAST(try_strptime(trim(budget_end), ['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS budget_end,
           CAST(try_strptime(trim(project_start), ['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS project_start,
           CAST(try_strptime(trim(project_end), ['%m/%d/%Y', '%Y-%m-%d', '%m/%d/%Y %I:%M:%S %p', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS project_end,
           total_cost, subproject_id,
           TRY_CAST(regexp_extract(batch_file, 'FY([0-9]{4})', 1) AS INTEGER) AS load_fy
    FROM nih_rows
),
base AS (
    SELECT * EXCLUDE (rn, load_fy) FROM (
        SELECT *, row_number() OVER (PARTITION BY application_id
                                     ORDER BY load_fy NULLS LAST, line_no NULLS LAST, batch_file) AS rn
        FROM parsed)
    WHERE rn = 1
),
nih_pages AS (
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
bulk_counts AS (SELECT fy, count(*) AS bulk_count FROM base WHERE fy IS NOT NULL GROUP BY fy),
api_counts AS (
    SELECT fy, count(*) AS api_count FROM (SELECT year(CAST(substr(json_extract_string(rec, '$.budget_start'), 1, 10) AS DATE) + INTERVAL 3 MONTH) AS fy FROM api) WHERE fy IS NOT NULL GROUP BY fy
)
SELECT CAST(coalesce(b.fy, a.fy) AS INTEGER) AS fy, b.bulk_count, a.api_count
FROM bulk_counts b FULL OUTER JOIN api_counts a ON a.fy = b.fy
