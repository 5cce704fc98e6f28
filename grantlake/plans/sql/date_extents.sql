-- Earliest and latest project dates per fiscal year, and over all rows (fy null).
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
SELECT fy, min(award_notice_date) AS min_award_notice_date, max(award_notice_date) AS max_award_notice_date,
       min(budget_start) AS min_budget_start, max(budget_start) AS max_budget_start,
       min(budget_end) AS min_budget_end, max(budget_end) AS max_budget_end,
       min(project_start) AS min_project_start, max(project_start) AS max_project_start,
       min(project_end) AS min_project_end, max(project_end) AS max_project_end FROM base WHERE fy IS NOT NULL GROUP BY fy
UNION ALL
SELECT CAST(NULL AS INTEGER), min(award_notice_date) AS min_award_notice_date, max(award_notice_date) AS max_award_notice_date,
       min(budget_start) AS min_budget_start, max(budget_start) AS max_budget_start,
       min(budget_end) AS min_budget_end, max(budget_end) AS max_budget_end,
       min(project_start) AS min_project_start, max(project_start) AS max_project_start,
       min(project_end) AS min_project_end, max(project_end) AS max_project_end FROM base
