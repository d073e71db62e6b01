-- uses: stage_outcomes
SELECT
    stage,
    grouping(species, technique, year)::INT AS rolled_up,
    species, technique, year,
    count(*) AS histories,
    sum(exposure)::BIGINT AS exposure_days,
    count(*) FILTER (failed) AS losses,
    1 - losses / exposure_days AS daily_survival,
    sqrt(daily_survival * (1 - daily_survival) / exposure_days) AS std_error
FROM stage_outcomes
WHERE exposure > 0
GROUP BY stage, CUBE (species, technique, year)
