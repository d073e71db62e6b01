-- uses: scoped_visits, site_year_covariates
WITH visited AS (
    SELECT *
    FROM (SELECT site, year, count(*) AS visits FROM scoped_visits GROUP BY ALL)
    LEFT JOIN site_year_covariates USING (site, year)
),
covariates AS (
    SELECT
        site, year, visits, has_management AS has_row,
        unnest(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']) AS covariate,
        unnest([exterior_fence, entry_fence, interior_fence, lights])::DOUBLE AS x
    FROM visited
    UNION ALL
    SELECT
        site, year, visits, has_climate,
        unnest(['ppt', 'tmin', 'tmean', 'tmax', 'dew', 'vpdmin', 'vpdmax']),
        unnest([ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax])
    FROM visited
)
SELECT site, year, covariate, if(has_row, 'no_value', 'no_row') AS reason, visits
FROM covariates
WHERE x IS NULL OR isnan(x)
