-- Awards breaking no stage 1 or stage 3 rule, counted and summed in cents per program and year.
WITH valid AS (
    SELECT * FROM awards
    WHERE NOT coalesce(
        _crawled_at IS NULL OR source IS NULL OR source = '' OR grant_id IS NULL OR grant_id = ''
        OR funder_org_name IS NULL OR funder_org_name = '' OR recipient_org_name IS NULL
        OR recipient_org_name = ''
        OR (award_currency IS NOT NULL AND award_currency <> '' AND length(award_currency) <> 3)
        OR (award_amount IS NOT NULL AND award_amount < 0 AND NOT isnan(award_amount))
        OR (award_amount_usd IS NOT NULL AND award_amount_usd < 0 AND NOT isnan(award_amount_usd))
        OR (award_amount IS NOT NULL AND award_currency IS NULL), false)
)
SELECT program_of_funder, grant_year, count(*) AS n_awards,
       CAST(sum(CASE WHEN award_amount_usd IS NOT NULL AND NOT isnan(award_amount_usd)
                     THEN CAST(round(award_amount_usd, 2) AS DECIMAL(20, 2)) END) AS DECIMAL(20, 2)) AS total_usd
FROM valid
GROUP BY program_of_funder, grant_year
