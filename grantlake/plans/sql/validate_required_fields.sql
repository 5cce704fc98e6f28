-- Stage 1: required award fields that are null or ''.
SELECT record_id, grant_id, 1 AS stage, 'empty' AS rule, field, CAST(NULL AS INTEGER) AS participant_pos
FROM (
    SELECT record_id, grant_id, '_crawled_at' AS field FROM awards WHERE _crawled_at IS NULL
    UNION ALL SELECT record_id, grant_id, 'source' FROM awards WHERE source IS NULL OR source = ''
    UNION ALL SELECT record_id, grant_id, 'grant_id' FROM awards WHERE grant_id IS NULL OR grant_id = ''
    UNION ALL SELECT record_id, grant_id, 'funder_org_name' FROM awards
        WHERE funder_org_name IS NULL OR funder_org_name = ''
    UNION ALL SELECT record_id, grant_id, 'recipient_org_name' FROM awards
        WHERE recipient_org_name IS NULL OR recipient_org_name = ''
)
