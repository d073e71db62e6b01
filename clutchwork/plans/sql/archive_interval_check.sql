SELECT
    seq, stage, nest, visit_date,
    exposure,
    coalesce(visit_date - lag(visit_date) OVER (PARTITION BY stage, nest ORDER BY visit_date, seq), 0)::INT
        AS expected_exposure,
    year,
    year(visit_date)::INT AS expected_year,
    julian_day,
    dayofyear(visit_date)::INT AS expected_julian_day
FROM exposure_archive
WHERE visit_date IS NOT NULL
QUALIFY exposure IS DISTINCT FROM expected_exposure
    OR year IS DISTINCT FROM expected_year
    OR julian_day IS DISTINCT FROM expected_julian_day
