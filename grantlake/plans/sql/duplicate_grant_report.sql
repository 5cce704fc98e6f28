-- Grant ids landed more than once, with distinct contents and crawl span.
WITH repeated AS (
    SELECT grant_id, count(*) AS n_rows, min(_crawled_at) AS first_crawled, max(_crawled_at) AS last_crawled
    FROM awards WHERE grant_id IS NOT NULL
    GROUP BY grant_id HAVING count(*) >= 2
),
versions AS (
    SELECT grant_id, count(*) AS n_versions FROM (
        SELECT DISTINCT grant_id, source, funder_org_name, recipient_org_name, funder_org_ror_id,
               recipient_org_ror_id, recipient_org_location, pi_name, named_participants, grant_year,
               grant_duration, grant_start_date, grant_end_date, award_amount, award_currency, award_amount_usd,
               source_url, grant_title, grant_description, program_of_funder, comments, raw_source_data,
               _award_schema_version
        FROM awards WHERE grant_id IN (SELECT grant_id FROM repeated))
    GROUP BY grant_id
)
SELECT r.grant_id, r.n_rows, v.n_versions, r.first_crawled, r.last_crawled
FROM repeated r JOIN versions v USING (grant_id)
