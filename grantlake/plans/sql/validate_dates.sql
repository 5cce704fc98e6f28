-- Stage 2 with as_of_year 2025: years outside 1900..2026 and start after end.
SELECT record_id, grant_id, 2 AS stage, 'year_range' AS rule, 'grant_year' AS field,
       CAST(NULL AS INTEGER) AS participant_pos
FROM awards
WHERE grant_year IS NOT NULL AND grant_year <> 0 AND grant_year NOT BETWEEN 1900 AND 2026
UNION ALL
SELECT record_id, grant_id, 2, 'date_order', 'grant_start_date', CAST(NULL AS INTEGER)
FROM awards
WHERE grant_start_date IS NOT NULL AND grant_end_date IS NOT NULL AND grant_start_date > grant_end_date
