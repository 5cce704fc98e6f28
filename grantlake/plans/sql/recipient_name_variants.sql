-- Per recipient key (NFC here, see funder_year_summary): written forms, rows and the most frequent form.
WITH forms AS (
    SELECT recipient_org_name AS form, count(*) AS n FROM awards
    WHERE recipient_org_name IS NOT NULL GROUP BY recipient_org_name
),
keyed AS (
    SELECT *, nullif(lower(regexp_replace(trim(nfc_normalize(form)), '\s+', ' ', 'g')), '') AS k FROM forms
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, form ASC) AS rn FROM keyed WHERE k IS NOT NULL
)
SELECT k AS recipient_key, count(*) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows,
       max(form) FILTER (WHERE rn = 1) AS top_form
FROM ranked GROUP BY k
