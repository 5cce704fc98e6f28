-- Fields that differ between an award's successive landings.
WITH landed AS (
    SELECT record_id, grant_id, _crawled_at,
           lag(record_id) OVER (PARTITION BY grant_id ORDER BY _crawled_at, record_id) AS previous_record_id
    FROM awards WHERE grant_id IS NOT NULL
),
texts AS (
    SELECT record_id, field, v
    FROM (SELECT * EXCLUDE (grant_id, _crawled_at, award_amount, award_amount_usd)
                   REPLACE (CAST(named_participants AS VARCHAR) AS named_participants, CAST(grant_year AS VARCHAR) AS grant_year,
                            CAST(grant_start_date AS VARCHAR) AS grant_start_date, CAST(grant_end_date AS VARCHAR) AS grant_end_date)
          FROM awards)
    UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (record_id))))
),
numbers AS (
    SELECT record_id, field, v
    FROM (SELECT record_id, award_amount, award_amount_usd FROM awards)
    UNPIVOT INCLUDE NULLS (v FOR field IN (award_amount, award_amount_usd))
)
SELECT n.record_id, n.field, l.grant_id, l.previous_record_id, l._crawled_at AS changed_at,
       CASE WHEN n.field <> 'named_participants' THEN o.v END AS old_text,
       CASE WHEN n.field <> 'named_participants' THEN n.v END AS new_text,
       CAST(NULL AS DOUBLE) AS old_number, CAST(NULL AS DOUBLE) AS new_number
FROM landed l JOIN texts n USING (record_id)
JOIN texts o ON o.record_id = l.previous_record_id AND o.field = n.field AND o.v IS DISTINCT FROM n.v
UNION ALL
SELECT n.record_id, n.field, l.grant_id, l.previous_record_id, l._crawled_at, NULL, NULL, o.v, n.v
FROM landed l JOIN numbers n USING (record_id)
JOIN numbers o ON o.record_id = l.previous_record_id AND o.field = n.field AND o.v IS DISTINCT FROM n.v
