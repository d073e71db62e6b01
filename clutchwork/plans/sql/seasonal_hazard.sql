-- uses: visit_intervals
SELECT
    stage, species,
    (1 + (dayofyear(visit_date - days_back::INT) - 1) // 7)::INT AS week,
    count(*) AS exposure_days,
    count(*) FILTER (days_back = 0 AND failed) AS losses,
    count(*) FILTER (days_back = 0 AND outcome = 'predation') AS predations,
    losses / exposure_days AS daily_hazard
FROM (SELECT *, unnest(range(exposure)) AS days_back FROM visit_intervals)
GROUP BY 1, 2, 3
