-- Stage 4: nameless participants by position, and PI participants on awards without a PI name.
WITH people AS (
    SELECT record_id, grant_id, pi_name,
           unnest(named_participants) AS p,
           unnest(range(len(named_participants))) AS pos
    FROM awards
    WHERE len(named_participants) > 0
)
SELECT record_id, grant_id, 4 AS stage, 'participant_schema' AS rule, 'full_name' AS field,
       CAST(pos AS INTEGER) AS participant_pos
FROM people
WHERE p.full_name IS NULL OR p.full_name = ''
UNION ALL
SELECT record_id, grant_id, 4, 'pi_without_pi_name', 'pi_name', CAST(NULL AS INTEGER)
FROM people
WHERE coalesce(p.is_pi, false) AND (pi_name IS NULL OR pi_name = '')
GROUP BY record_id, grant_id
