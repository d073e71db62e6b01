-- uses: staged_exposure
SELECT
    stage, site, year,
    count(*) AS visits,
    count(DISTINCT [nest]) AS nests,
    sum(exposure)::BIGINT AS exposure_days,
    sum(COLUMNS(['s', 'p', 'a', 'w', 'f', 'u']))::BIGINT
FROM staged_exposure
GROUP BY stage, site, year
