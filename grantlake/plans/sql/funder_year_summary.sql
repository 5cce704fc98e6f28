-- Per source and grant year over current awards (latest crawl per grant id): awards, distinct
-- recipient keys, awards with an amount and awards with participants.  Recipient keys here use
-- NFC normalisation, which equals NFKC on names without compatibility characters.
WITH cur AS (
    SELECT * FROM awards WHERE grant_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) AS rn
        FROM awards WHERE grant_id IS NOT NULL)
    WHERE rn = 1
),
keyed AS (
    SELECT *, nullif(lower(regexp_replace(trim(nfc_normalize(recipient_org_name)), '\s+', ' ', 'g')), '') AS k
    FROM cur
)
SELECT source, grant_year, count(*) AS n_awards, count(DISTINCT k) AS n_recipients,
       count(*) FILTER (WHERE award_amount IS NOT NULL AND NOT isnan(award_amount)) AS n_with_amount,
       count(*) FILTER (WHERE len(named_participants) > 0) AS n_with_participants
FROM keyed
GROUP BY source, grant_year
