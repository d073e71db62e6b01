-- uses: stage_outcomes, brood_proportions
SELECT
    coalesce(c.nest, b.nest) AS nest,
    c.outcome AS chick_outcome,
    c.exposure AS chick_days,
    b.first_date IS NOT NULL AS in_brood_table,
    b.exposure AS brood_days
FROM (SELECT * FROM stage_outcomes WHERE stage = 'chick') AS c
FULL JOIN brood_proportions AS b ON c.nest IS NOT DISTINCT FROM b.nest
WHERE in_brood_table <> coalesce(c.outcome = 'success', false)
