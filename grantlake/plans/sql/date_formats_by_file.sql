WITH lines AS (
    SELECT batch_file, line_no, any_value(award_notice_date) AS award_notice_date, any_value(budget_start) AS budget_start,
           any_value(budget_end) AS budget_end, any_value(project_start) AS project_start, any_value(project_end) AS project_end
    FROM nih_rows GROUP BY batch_file, line_no
),
cells AS (
    SELECT * FROM lines
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (award_notice_date, budget_start, budget_end, project_start, project_end))
),
parts AS (
    SELECT batch_file, column_name,
           regexp_extract(trim(written), '^(\d{1,2}/\d{1,2}/\d{4})(\s+\d{1,2}:\d{2}(:\d{2})?(\s*[AaPp][Mm])?)?$', 1) AS slashed
    FROM cells
),
dates AS (
    SELECT batch_file, column_name, try_strptime(slashed, '%m/%d/%Y') AS month_first, try_strptime(slashed, '%d/%m/%Y') AS day_first
    FROM parts
),
counts AS (
    SELECT batch_file, column_name,
           count(*) FILTER (month_first IS NOT NULL AND day_first IS NULL) AS n_month_first,
           count(*) FILTER (day_first IS NOT NULL AND month_first IS NULL) AS n_day_first,
           count(*) FILTER (month_first <> day_first) AS n_ambiguous
    FROM dates GROUP BY batch_file, column_name
)
SELECT *, CASE WHEN n_month_first > n_day_first THEN 'month_first' WHEN n_day_first > n_month_first THEN 'day_first' END AS date_order
FROM counts
