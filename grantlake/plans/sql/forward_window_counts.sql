-- For every day from the first notice to the last plus one, notices in the 14 days from it.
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
, days AS (
    SELECT CAST(unnest(generate_series(CAST(min(award_notice_date) AS TIMESTAMP),
                                       CAST(max(award_notice_date) + 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM base
),
daily AS (SELECT award_notice_date AS d, count(*) AS c FROM base WHERE award_notice_date IS NOT NULL GROUP BY 1),
windows AS (
    SELECT days.day, CAST(coalesce(sum(daily.c), 0) AS BIGINT) AS n
    FROM days LEFT JOIN daily ON daily.d >= days.day AND daily.d < days.day + 14
    GROUP BY days.day
)
SELECT day, n FROM windows
