-- uses: visit_intervals
SELECT
    nest,
    stage,
    first(COLUMNS(['species', 'site', 'year', 'technique', 'julian_day']) ORDER BY visit_date, seq),
    min(visit_date) AS first_date,
    max(visit_date) AS last_date,
    count(*) AS visits,
    sum(exposure)::INT AS exposure,
    max(outcome) FILTER (is_last) AS outcome,
    bool_or(failed) AS failed
FROM visit_intervals
GROUP BY nest, stage
