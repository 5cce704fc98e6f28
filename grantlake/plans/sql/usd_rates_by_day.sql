-- For every day from the first rate to the last plus five, and every currency but USD (plus EUR):
-- the latest day within five days back with both rates, and US dollars per unit on it.
WITH r AS (
    SELECT DISTINCT rate_date, upper(trim(currency)) AS currency, per_eur FROM fx_rates
),
usd AS (SELECT rate_date, per_eur AS usd_rate FROM r WHERE currency = 'USD'),
pairs AS (
    SELECT c.currency, c.rate_date, c.per_eur AS cur_rate, u.usd_rate
    FROM r c JOIN usd u USING (rate_date) WHERE c.currency NOT IN ('USD', 'EUR')
    UNION ALL SELECT 'EUR', rate_date, 1.0, usd_rate FROM usd
),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(rate_date) AS TIMESTAMP), CAST(max(rate_date) + 5 AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS day
    FROM r
),
best AS (
    SELECT d.day, p.currency, max(p.rate_date) AS rate_date
    FROM days d JOIN pairs p ON p.rate_date BETWEEN d.day - 5 AND d.day
    GROUP BY d.day, p.currency
)
SELECT b.day, b.currency, b.rate_date, p.usd_rate / p.cur_rate AS usd_per_unit
FROM best b JOIN pairs p ON p.currency = b.currency AND p.rate_date = b.rate_date
