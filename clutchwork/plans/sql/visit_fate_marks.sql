-- uses: visit_intervals
SELECT
    seq, nest, stage, outcome,
    (outcome IN ('hatch', 'success'))::INT AS s,
    (outcome = 'predation')::INT AS p,
    (outcome = 'abandoned')::INT AS a,
    (outcome = 'weather')::INT AS w,
    (outcome = 'flooded')::INT AS f,
    (outcome = 'unknown')::INT AS u
FROM visit_intervals
