-- Spells of funding per recipient, by the days covered.  Recipient keys use NFC (see funder_year_summary).
WITH cur AS (
    SELECT * FROM awards WHERE grant_id IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) AS rn
        FROM awards WHERE grant_id IS NOT NULL)
    WHERE rn = 1
),
a AS (
    SELECT nullif(lower(regexp_replace(trim(nfc_normalize(recipient_org_name)), '\s+', ' ', 'g')), '') AS recipient_key,
           funder_org_name, grant_start_date AS s, grant_end_date AS e
    FROM cur WHERE grant_start_date <= grant_end_date
),
openings AS (
    -- A day opens a spell if an award starts on it and none covers the day before.
    SELECT DISTINCT recipient_key, s FROM a
    WHERE recipient_key IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM a b WHERE b.recipient_key = a.recipient_key AND b.s < a.s AND b.e >= a.s - 1)
),
spells AS (SELECT recipient_key, s AS spell_start, lead(s) OVER (PARTITION BY recipient_key ORDER BY s) AS following FROM openings)
SELECT recipient_key, spell_start, max(e) AS spell_end, count(*) AS n_awards, count(DISTINCT funder_org_name) AS n_funders,
       (any_value(following) - max(e) - 1)::INT AS gap_days
FROM spells JOIN a USING (recipient_key) WHERE s >= spell_start AND (following IS NULL OR s < following)
GROUP BY recipient_key, spell_start
