-- Each before or after year's predation rate less that of the controls in the same year.
-- uses: impact_design, site_year_fates
SELECT
    treatment, site, year, start_year, period,
    p / exposure_days
        - sum(p) FILTER (period = 'control') OVER w / sum(exposure_days) FILTER (period = 'control') OVER w AS gap
FROM impact_design JOIN site_year_fates USING (site, year)
WHERE stage = 'nest' AND exposure_days > 0
WINDOW w AS (PARTITION BY treatment, year)
QUALIFY gap IS NOT NULL AND period IN ('before', 'after')
