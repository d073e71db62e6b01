-- uses: scoped_visits
SELECT
    seq, nest, visit_date, stage, nest_status, chick_status,
    row_number() OVER (ORDER BY nest NULLS LAST, visit_date, seq) AS sort_position,
    row_number() OVER (PARTITION BY nest ORDER BY visit_date, seq) AS visit_number
FROM scoped_visits
