-- Every award with good and the distinct rules of stages 1 to 4 it breaks (as_of_year 2025).
WITH people AS (
    SELECT record_id, pi_name,
           unnest(named_participants) AS p,
           unnest(range(len(named_participants))) AS pos
    FROM awards
    WHERE len(named_participants) > 0
),
v AS (
    SELECT record_id, 'empty' AS rule FROM awards
        WHERE _crawled_at IS NULL OR source IS NULL OR source = '' OR grant_id IS NULL OR grant_id = ''
           OR funder_org_name IS NULL OR funder_org_name = '' OR recipient_org_name IS NULL
           OR recipient_org_name = ''
    UNION ALL SELECT record_id, 'year_range' FROM awards
        WHERE grant_year IS NOT NULL AND grant_year <> 0 AND grant_year NOT BETWEEN 1900 AND 2026
    UNION ALL SELECT record_id, 'date_order' FROM awards
        WHERE grant_start_date IS NOT NULL AND grant_end_date IS NOT NULL AND grant_start_date > grant_end_date
    UNION ALL SELECT record_id, 'currency_length' FROM awards
        WHERE award_currency IS NOT NULL AND award_currency <> '' AND length(award_currency) <> 3
    UNION ALL SELECT record_id, 'negative_amount' FROM awards
        WHERE (award_amount < 0 AND NOT isnan(award_amount))
           OR (award_amount_usd < 0 AND NOT isnan(award_amount_usd))
    UNION ALL SELECT record_id, 'missing_currency' FROM awards
        WHERE award_amount IS NOT NULL AND award_currency IS NULL
    UNION ALL SELECT record_id, 'participant_schema' FROM people WHERE p.full_name IS NULL OR p.full_name = ''
    UNION ALL SELECT record_id, 'pi_without_pi_name' FROM people
        WHERE coalesce(p.is_pi, false) AND (pi_name IS NULL OR pi_name = '')
),
per_award AS (
    SELECT record_id, list_sort(list_distinct(list(rule))) AS rules FROM v GROUP BY record_id
)
SELECT a.record_id, a.grant_id, r.rules IS NULL AS good,
       coalesce(r.rules, CAST([] AS VARCHAR[])) AS rules
FROM awards a LEFT JOIN per_award r USING (record_id)
