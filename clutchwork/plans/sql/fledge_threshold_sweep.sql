-- uses: judged_visits
WITH candidates AS (
    SELECT species, unnest(generate_series(15, 35))::INT AS threshold FROM (VALUES ('PIPL'), ('LETE')) AS s (species)
)
SELECT
    species,
    threshold,
    count(seq) AS broods,
    count(*) FILTER (recorded_outcome = 'unknown') AS unknown_broods,
    count(*) FILTER (recorded_outcome = 'unknown' AND total_exposure > threshold) AS upgraded,
    upgraded + count(*) FILTER (chick_status = 'Fledged') AS successes,
    successes / nullif(broods, 0) AS success_share
FROM candidates LEFT JOIN (SELECT * FROM judged_visits WHERE stage = 'chick' AND is_last) USING (species)
GROUP BY species, threshold
