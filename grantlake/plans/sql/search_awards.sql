-- The 50 current awards that fit each query best, by BM25 over title and description.  Texts use NFC (see funder_year_summary).
WITH cur AS (
    SELECT grant_id, grant_title, grant_description FROM awards WHERE grant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) = 1
),
texts AS (
    SELECT grant_id, regexp_extract_all(lower(nfc_normalize(concat_ws(' ', grant_title, grant_description))), '[\pL\pM\p{Nd}]+') AS words
    FROM cur
),
counted AS (SELECT grant_id, words, len(words) AS l FROM texts WHERE len(words) > 0),
totals AS (SELECT count(*) AS n_all, avg(l) AS mean_l FROM counted),
wanted AS (
    SELECT query, unnest(string_split(query, ' ')) AS word
    FROM (VALUES ('research data archive'), ('community training network')) q(query)
),
hits AS (
    SELECT grant_id, l, word, count(*) AS f
    FROM (SELECT grant_id, l, unnest(words) AS word FROM counted)
    WHERE word IN (SELECT word FROM wanted)
    GROUP BY ALL
),
holding AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
scored AS (
    SELECT query, grant_id,
           round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean_l))), 6) AS score
    FROM hits JOIN holding USING (word) JOIN wanted USING (word) CROSS JOIN totals
    GROUP BY query, grant_id
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, grant_id)::INTEGER AS rank, grant_id, score
FROM scored
QUALIFY rank <= 50
