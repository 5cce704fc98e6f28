-- Funders with common recipients among current awards.  Recipient keys use NFC (see funder_year_summary).
WITH cur AS (
    SELECT * FROM awards WHERE grant_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) AS rn
        FROM awards WHERE grant_id IS NOT NULL)
    WHERE rn = 1
),
r AS (SELECT DISTINCT rate_date, upper(trim(currency)) AS currency, per_eur FROM fx_rates),
pairs AS (
    SELECT c.currency, c.rate_date, u.per_eur / c.per_eur AS factor
    FROM (SELECT * FROM r WHERE currency NOT IN ('USD', 'EUR')
          UNION ALL SELECT rate_date, 'EUR', 1.0 FROM r WHERE currency = 'USD') c
    JOIN r u ON u.currency = 'USD' AND u.rate_date = c.rate_date
),
factors AS (
    SELECT a.record_id, max_by(p.factor, p.rate_date) AS factor
    FROM cur a JOIN pairs p ON p.currency = upper(trim(a.award_currency))
        AND p.rate_date BETWEEN a.grant_start_date - 5 AND a.grant_start_date
    GROUP BY a.record_id
),
conv AS (
    SELECT cur.*, CASE WHEN isnan(award_amount) THEN NULL
                       WHEN upper(trim(award_currency)) = 'USD' THEN award_amount
                       ELSE award_amount * factor END AS usd
    FROM cur LEFT JOIN factors USING (record_id)
),
given AS (
    SELECT nullif(lower(regexp_replace(trim(nfc_normalize(recipient_org_name)), '\s+', ' ', 'g')), '') AS recipient,
           funder_org_name AS funder, sum(usd) AS usd
    FROM conv GROUP BY ALL
)
SELECT a.funder AS funder_a, b.funder AS funder_b, count(*) AS n_recipients, sum(a.usd) AS usd_a, sum(b.usd) AS usd_b
FROM given a JOIN given b ON a.recipient = b.recipient AND a.funder < b.funder
GROUP BY ALL
