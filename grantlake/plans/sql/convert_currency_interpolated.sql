-- Each award in US dollars at 1 January of its grant year, rates interpolated linearly in time.
WITH r AS (
    SELECT DISTINCT rate_date, upper(trim(currency)) AS currency, per_eur FROM fx_rates
),
a AS (
    SELECT record_id, grant_id, award_currency, award_amount, upper(trim(award_currency)) AS cur,
           CASE WHEN grant_year BETWEEN 1900 AND 2100 THEN make_date(grant_year, 1, 1) END AS d
    FROM awards
),
need AS (SELECT DISTINCT d FROM a WHERE d IS NOT NULL),
prev AS (
    SELECT n.d, r.currency, max(r.rate_date) AS pd FROM need n JOIN r ON r.rate_date <= n.d GROUP BY n.d, r.currency
),
nxt AS (
    SELECT n.d, r.currency, min(r.rate_date) AS nd FROM need n JOIN r ON r.rate_date >= n.d GROUP BY n.d, r.currency
),
interp AS (
    SELECT p.d, p.currency,
           CASE WHEN p.pd = p.d THEN rp.per_eur
                ELSE rp.per_eur + (rn.per_eur - rp.per_eur) * date_diff('day', p.pd, p.d)
                                  / date_diff('day', p.pd, x.nd) END AS rate
    FROM prev p
    JOIN nxt x ON x.d = p.d AND x.currency = p.currency
    JOIN r rp ON rp.currency = p.currency AND rp.rate_date = p.pd
    JOIN r rn ON rn.currency = x.currency AND rn.rate_date = x.nd
)
SELECT a.record_id, a.grant_id, a.award_currency,
       CASE WHEN a.cur = 'USD' THEN a.award_amount
            WHEN a.d IS NOT NULL THEN a.award_amount / (CASE WHEN a.cur = 'EUR' THEN 1.0 ELSE ic.rate END) * iu.rate
       END AS usd
FROM a
LEFT JOIN interp ic ON ic.d = a.d AND ic.currency = a.cur
LEFT JOIN interp iu ON iu.d = a.d AND iu.currency = 'USD'
