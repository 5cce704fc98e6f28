-- Per fiscal year: size, mechanism check, most common mechanism and notice span.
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
)
, grid AS (SELECT fy,
       count(*) FILTER (WHERE funding_mechanism = 'SB') AS "SB",
       count(*) FILTER (WHERE funding_mechanism = 'RP') AS "RP",
       count(*) FILTER (WHERE funding_mechanism = 'RC') AS "RC",
       count(*) FILTER (WHERE funding_mechanism = 'OR') AS "OR",
       count(*) FILTER (WHERE funding_mechanism = 'TR') AS "TR",
       count(*) FILTER (WHERE funding_mechanism = 'TI') AS "TI",
       count(*) FILTER (WHERE funding_mechanism = 'CO') AS "CO",
       count(*) FILTER (WHERE funding_mechanism = 'IM') AS "IM",
       count(*) FILTER (WHERE funding_mechanism = 'IAA') AS "IAA",
       count(*) FILTER (WHERE funding_mechanism = 'SRDC') AS "SRDC",
       count(*) FILTER (WHERE funding_mechanism = 'Other') AS "Other"
FROM base WHERE fy IS NOT NULL GROUP BY fy),
per_year AS (
    SELECT fy, count(*) AS n, count(*) FILTER (WHERE funding_mechanism IN ('SB', 'RP', 'RC', 'OR', 'TR', 'TI', 'CO', 'IM', 'IAA', 'SRDC', 'Other')) AS filtered,
           min(award_notice_date) AS first_notice, max(award_notice_date) AS last_notice
    FROM base WHERE fy IS NOT NULL GROUP BY fy
),
mech AS (
    SELECT fy, funding_mechanism, count(*) AS c FROM base
    WHERE fy IS NOT NULL AND funding_mechanism IS NOT NULL GROUP BY fy, funding_mechanism
),
top AS (
    SELECT fy, funding_mechanism AS top_mechanism FROM (
        SELECT *, row_number() OVER (PARTITION BY fy ORDER BY c DESC, funding_mechanism ASC) AS rn FROM mech)
    WHERE rn = 1
)
SELECT p.fy, p.n, p.filtered,
       p.filtered = (g."SB" + g."RP" + g."RC" + g."OR" + g."TR" + g."TI" + g."CO" + g."IM" + g."IAA" + g."SRDC" + g."Other") AS adds_up,
       t.top_mechanism, p.first_notice, p.last_notice
FROM per_year p JOIN grid g USING (fy) LEFT JOIN top t USING (fy)
