-- One row per listed participant, with its 0-based position.
WITH people AS (
    SELECT record_id, grant_id,
           unnest(named_participants) AS p,
           unnest(range(len(named_participants))) AS pos
    FROM awards
    WHERE len(named_participants) > 0
)
SELECT record_id, grant_id, CAST(pos AS INTEGER) AS pos, p.full_name AS full_name, p.is_pi AS is_pi,
       p.grant_role AS grant_role, p.first_name AS first_name, p.last_name AS last_name,
       p.affiliations AS affiliations
FROM people
