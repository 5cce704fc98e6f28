-- Recipients ranked by US-dollar totals over current awards, each converted at its start date's
-- rate with a five-day look-back.  Recipient keys use NFC (see funder_year_summary).
WITH cur AS (
    SELECT * FROM awards WHERE grant_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) AS rn
        FROM awards WHERE grant_id IS NOT NULL)
    WHERE rn = 1
),
r AS (SELECT DISTINCT rate_date, upper(trim(currency)) AS currency, per_eur FROM fx_rates),
usd AS (SELECT rate_date, per_eur AS usd_rate FROM r WHERE currency = 'USD'),
pairs AS (
    SELECT c.currency, c.rate_date, c.per_eur AS cur_rate, u.usd_rate
    FROM r c JOIN usd u USING (rate_date) WHERE c.currency NOT IN ('USD', 'EUR')
    UNION ALL SELECT 'EUR', rate_date, 1.0, usd_rate FROM usd
),
a AS (
    SELECT record_id, award_amount, grant_start_date, upper(trim(award_currency)) AS cur,
           nullif(lower(regexp_replace(trim(nfc_normalize(recipient_org_name)), '\s+', ' ', 'g')), '') AS k
    FROM cur
),
m AS (
    SELECT a.record_id, max(p.rate_date) AS rate_date
    FROM a JOIN pairs p ON p.currency = a.cur AND p.rate_date BETWEEN a.grant_start_date - 5 AND a.grant_start_date
    GROUP BY a.record_id
),
conv AS (
    SELECT a.k,
           CASE WHEN a.cur = 'USD' THEN a.award_amount
                WHEN m.rate_date IS NOT NULL THEN a.award_amount / p.cur_rate * p.usd_rate END AS usd
    FROM a LEFT JOIN m USING (record_id)
    LEFT JOIN pairs p ON p.currency = a.cur AND p.rate_date = m.rate_date
),
totals AS (
    SELECT k AS recipient_key, count(*) AS n_awards,
           CAST(sum(CASE WHEN usd IS NOT NULL AND NOT isnan(usd)
                         THEN CAST(round(usd, 2) AS DECIMAL(20, 2)) END) AS DECIMAL(20, 2)) AS total_usd
    FROM conv WHERE k IS NOT NULL GROUP BY k
)
SELECT recipient_key, n_awards, total_usd,
       CAST(row_number() OVER (ORDER BY total_usd DESC NULLS LAST, recipient_key ASC) AS INTEGER) AS rank
FROM totals
