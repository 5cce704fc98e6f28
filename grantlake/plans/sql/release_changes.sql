-- Grants added or updated between the releases of 2025-01-01 and 2026-01-01.
WITH later AS (
    SELECT * FROM awards WHERE _crawled_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND grant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) = 1
),
earlier AS (
    SELECT * FROM awards WHERE _crawled_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND grant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY grant_id ORDER BY _crawled_at DESC, record_id DESC) = 1
),
compared AS (
    SELECT n.grant_id, n.record_id, o.record_id AS previous_record_id, list_filter([
        CASE WHEN n._award_schema_version IS DISTINCT FROM o._award_schema_version THEN '_award_schema_version' END,
        CASE WHEN n.award_amount IS DISTINCT FROM o.award_amount THEN 'award_amount' END,
        CASE WHEN n.award_amount_usd IS DISTINCT FROM o.award_amount_usd THEN 'award_amount_usd' END,
        CASE WHEN n.award_currency IS DISTINCT FROM o.award_currency THEN 'award_currency' END,
        CASE WHEN n.comments IS DISTINCT FROM o.comments THEN 'comments' END,
        CASE WHEN n.funder_org_name IS DISTINCT FROM o.funder_org_name THEN 'funder_org_name' END,
        CASE WHEN n.funder_org_ror_id IS DISTINCT FROM o.funder_org_ror_id THEN 'funder_org_ror_id' END,
        CASE WHEN n.grant_description IS DISTINCT FROM o.grant_description THEN 'grant_description' END,
        CASE WHEN n.grant_duration IS DISTINCT FROM o.grant_duration THEN 'grant_duration' END,
        CASE WHEN n.grant_end_date IS DISTINCT FROM o.grant_end_date THEN 'grant_end_date' END,
        CASE WHEN n.grant_start_date IS DISTINCT FROM o.grant_start_date THEN 'grant_start_date' END,
        CASE WHEN n.grant_title IS DISTINCT FROM o.grant_title THEN 'grant_title' END,
        CASE WHEN n.grant_year IS DISTINCT FROM o.grant_year THEN 'grant_year' END,
        CASE WHEN n.named_participants IS DISTINCT FROM o.named_participants THEN 'named_participants' END,
        CASE WHEN n.pi_name IS DISTINCT FROM o.pi_name THEN 'pi_name' END,
        CASE WHEN n.program_of_funder IS DISTINCT FROM o.program_of_funder THEN 'program_of_funder' END,
        CASE WHEN n.raw_source_data IS DISTINCT FROM o.raw_source_data THEN 'raw_source_data' END,
        CASE WHEN n.recipient_org_location IS DISTINCT FROM o.recipient_org_location THEN 'recipient_org_location' END,
        CASE WHEN n.recipient_org_name IS DISTINCT FROM o.recipient_org_name THEN 'recipient_org_name' END,
        CASE WHEN n.recipient_org_ror_id IS DISTINCT FROM o.recipient_org_ror_id THEN 'recipient_org_ror_id' END,
        CASE WHEN n.source IS DISTINCT FROM o.source THEN 'source' END,
        CASE WHEN n.source_url IS DISTINCT FROM o.source_url THEN 'source_url' END
    ], lambda x: x IS NOT NULL) AS differing
    FROM later n LEFT JOIN earlier o USING (grant_id)
)
SELECT grant_id, CASE WHEN previous_record_id IS NULL THEN 'added' ELSE 'updated' END AS change, record_id, previous_record_id,
       CASE WHEN previous_record_id IS NOT NULL THEN differing END AS changed_fields
FROM compared WHERE previous_record_id IS NULL OR len(differing) > 0
