-- uses: stage_outcomes
SELECT
    species, year, count(*) AS nests,
    quantile_cont(julian_day, 0.1) AS early_day,
    quantile_cont(julian_day, 0.5) AS median_day,
    quantile_cont(julian_day, 0.9) AS late_day,
    median_day - any_value(usual_day) AS shift_days
FROM (SELECT *, median(julian_day) OVER (PARTITION BY species) AS usual_day FROM stage_outcomes WHERE stage = 'nest')
GROUP BY species, year
