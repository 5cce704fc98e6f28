-- Rule counts of the lowest failing stage (as_of_year 2025, no extra required fields).
WITH people AS (
    SELECT record_id, pi_name,
           unnest(named_participants) AS p,
           unnest(range(len(named_participants))) AS pos
    FROM awards
    WHERE len(named_participants) > 0
),
v AS (
    SELECT 1 AS stage, 'empty' AS rule FROM awards WHERE _crawled_at IS NULL
    UNION ALL SELECT 1, 'empty' FROM awards WHERE source IS NULL OR source = ''
    UNION ALL SELECT 1, 'empty' FROM awards WHERE grant_id IS NULL OR grant_id = ''
    UNION ALL SELECT 1, 'empty' FROM awards WHERE funder_org_name IS NULL OR funder_org_name = ''
    UNION ALL SELECT 1, 'empty' FROM awards WHERE recipient_org_name IS NULL OR recipient_org_name = ''
    UNION ALL SELECT 2, 'year_range' FROM awards
        WHERE grant_year IS NOT NULL AND grant_year <> 0 AND grant_year NOT BETWEEN 1900 AND 2026
    UNION ALL SELECT 2, 'date_order' FROM awards
        WHERE grant_start_date IS NOT NULL AND grant_end_date IS NOT NULL AND grant_start_date > grant_end_date
    UNION ALL SELECT 3, 'currency_length' FROM awards
        WHERE award_currency IS NOT NULL AND award_currency <> '' AND length(award_currency) <> 3
    UNION ALL SELECT 3, 'negative_amount' FROM awards WHERE award_amount < 0 AND NOT isnan(award_amount)
    UNION ALL SELECT 3, 'negative_amount' FROM awards WHERE award_amount_usd < 0 AND NOT isnan(award_amount_usd)
    UNION ALL SELECT 3, 'missing_currency' FROM awards WHERE award_amount IS NOT NULL AND award_currency IS NULL
    UNION ALL SELECT 4, 'participant_schema' FROM people WHERE p.full_name IS NULL OR p.full_name = ''
    UNION ALL SELECT 4, 'pi_without_pi_name' FROM people
        WHERE coalesce(p.is_pi, false) AND (pi_name IS NULL OR pi_name = '')
    UNION ALL SELECT 5, 'required' FROM awards WHERE _crawled_at IS NULL
    UNION ALL SELECT 5, 'required' FROM awards WHERE source IS NULL
    UNION ALL SELECT 5, 'required' FROM awards WHERE grant_id IS NULL
    UNION ALL SELECT 5, 'required' FROM awards WHERE funder_org_name IS NULL
    UNION ALL SELECT 5, 'required' FROM awards WHERE recipient_org_name IS NULL
    UNION ALL SELECT 5, 'version' FROM awards WHERE _award_schema_version IS NULL
    UNION ALL SELECT 5, 'participant_type' FROM people WHERE p.full_name IS NULL
    UNION ALL SELECT 5, 'participant_type' FROM people WHERE p.is_pi IS NULL
)
SELECT stage, rule, count(*) AS n
FROM v
WHERE stage = (SELECT min(stage) FROM v)
GROUP BY stage, rule
