-- uses: stage_outcomes
SELECT
    n.nest, n.species, n.site, n.year, n.last_date AS last_nest_date, c.first_date AS first_chick_date,
    (c.first_date - n.last_date)::INT AS gap_days, n.exposure + c.exposure AS counted_days
FROM stage_outcomes AS n JOIN stage_outcomes AS c ON n.nest IS NOT DISTINCT FROM c.nest
WHERE n.stage = 'nest' AND c.stage = 'chick'
