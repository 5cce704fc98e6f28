-- Stage 3: currency code length, negative amounts (NaN passes), amount without a currency.
SELECT record_id, grant_id, 3 AS stage, 'currency_length' AS rule, 'award_currency' AS field,
       CAST(NULL AS INTEGER) AS participant_pos
FROM awards
WHERE award_currency IS NOT NULL AND award_currency <> '' AND length(award_currency) <> 3
UNION ALL
SELECT record_id, grant_id, 3, 'negative_amount', 'award_amount', CAST(NULL AS INTEGER)
FROM awards WHERE award_amount < 0 AND NOT isnan(award_amount)
UNION ALL
SELECT record_id, grant_id, 3, 'negative_amount', 'award_amount_usd', CAST(NULL AS INTEGER)
FROM awards WHERE award_amount_usd < 0 AND NOT isnan(award_amount_usd)
UNION ALL
SELECT record_id, grant_id, 3, 'missing_currency', 'award_currency', CAST(NULL AS INTEGER)
FROM awards WHERE award_amount IS NOT NULL AND award_currency IS NULL
