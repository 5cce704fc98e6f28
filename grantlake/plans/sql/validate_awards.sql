-- Stage 5: nulls in required fields, participant name and PI flag, and schema version.
WITH people AS (
    SELECT record_id, grant_id,
           unnest(named_participants) AS p,
           unnest(range(len(named_participants))) AS pos
    FROM awards
    WHERE len(named_participants) > 0
)
SELECT record_id, grant_id, 5 AS stage, rule, field, CAST(participant_pos AS INTEGER) AS participant_pos
FROM (
    SELECT record_id, grant_id, 'required' AS rule, '_crawled_at' AS field, NULL AS participant_pos
        FROM awards WHERE _crawled_at IS NULL
    UNION ALL SELECT record_id, grant_id, 'required', 'source', NULL FROM awards WHERE source IS NULL
    UNION ALL SELECT record_id, grant_id, 'required', 'grant_id', NULL FROM awards WHERE grant_id IS NULL
    UNION ALL SELECT record_id, grant_id, 'required', 'funder_org_name', NULL FROM awards
        WHERE funder_org_name IS NULL
    UNION ALL SELECT record_id, grant_id, 'required', 'recipient_org_name', NULL FROM awards
        WHERE recipient_org_name IS NULL
    UNION ALL SELECT record_id, grant_id, 'version', '_award_schema_version', NULL FROM awards
        WHERE _award_schema_version IS NULL
    UNION ALL SELECT record_id, grant_id, 'participant_type', 'full_name', pos FROM people
        WHERE p.full_name IS NULL
    UNION ALL SELECT record_id, grant_id, 'participant_type', 'is_pi', pos FROM people
        WHERE p.is_pi IS NULL
)
