-- uses: stage_outcomes, brood_proportions
WITH counted AS (
    SELECT site, year, species, true AS is_nest, outcome, 0 AS flown FROM stage_outcomes WHERE stage = 'nest'
    UNION ALL
    SELECT site, year, species, false, NULL, round(proportion * greatest(max_chicks, 0)) FROM brood_proportions
)
SELECT
    site, year, species,
    count(*) FILTER (is_nest) AS nests,
    count(*) FILTER (outcome = 'hatch') AS hatched,
    count(*) FILTER (NOT is_nest) AS fledged_broods,
    sum(flown)::BIGINT AS fledglings,
    fledglings / nullif(nests, 0) AS fledglings_per_nest
FROM counted
GROUP BY site, year, species
