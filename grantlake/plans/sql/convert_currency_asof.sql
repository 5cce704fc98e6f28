-- Each award in US dollars at the latest day within five days before its start on which both
-- its currency and USD have euro rates (the euro itself is 1); USD amounts are copied.
WITH r AS (
    SELECT DISTINCT rate_date, upper(trim(currency)) AS currency, per_eur FROM fx_rates
),
usd AS (SELECT rate_date, per_eur AS usd_rate FROM r WHERE currency = 'USD'),
pairs AS (
    SELECT c.currency, c.rate_date, c.per_eur AS cur_rate, u.usd_rate
    FROM r c JOIN usd u USING (rate_date) WHERE c.currency NOT IN ('USD', 'EUR')
    UNION ALL SELECT 'EUR', rate_date, 1.0, usd_rate FROM usd
),
a AS (
    SELECT record_id, grant_id, award_currency, award_amount, grant_start_date,
           upper(trim(award_currency)) AS cur
    FROM awards
),
m AS (
    SELECT a.record_id, max(p.rate_date) AS rate_date
    FROM a JOIN pairs p ON p.currency = a.cur AND p.rate_date BETWEEN a.grant_start_date - 5 AND a.grant_start_date
    GROUP BY a.record_id
)
SELECT a.record_id, a.grant_id, a.award_currency,
       CASE WHEN a.cur = 'USD' THEN NULL ELSE m.rate_date END AS rate_date,
       CASE WHEN a.cur = 'USD' THEN a.award_amount
            WHEN m.rate_date IS NOT NULL THEN a.award_amount / p.cur_rate * p.usd_rate END AS usd
FROM a
LEFT JOIN m USING (record_id)
LEFT JOIN pairs p ON p.currency = a.cur AND p.rate_date = m.rate_date
