-- Projects and total cost (in cents) per fiscal year and agency code, with the agency's acronym and id.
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
counts AS (
    SELECT fy, admin_ic, count(*) AS n_projects,
           CAST(sum(CASE WHEN total_cost IS NOT NULL AND NOT isnan(total_cost)
                         THEN CAST(round(total_cost, 2) AS DECIMAL(20, 2)) END) AS DECIMAL(20, 2)) AS total_cost
    FROM base WHERE fy IS NOT NULL GROUP BY fy, admin_ic
)
SELECT c.fy, c.admin_ic, a.acronym, a.ror_id, c.n_projects, c.total_cost, a.org_code IS NOT NULL AS known
FROM counts c LEFT JOIN agencies a ON a.org_code = c.admin_ic
