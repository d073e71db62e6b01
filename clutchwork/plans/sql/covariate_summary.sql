-- uses: staged_exposure
WITH figures AS (
    SELECT
        stage,
        unnest(['exposure', 'julian_day', 'ppt', 'tmin', 'tmean', 'tmax', 'dew', 'vpdmin', 'vpdmax']) AS measure,
        unnest([exposure, julian_day, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax]) AS x
    FROM staged_exposure
)
SELECT
    stage, measure, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
    avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(*) AS value_count,
    count(*) FILTER (x = 0) AS zero_count
FROM figures
GROUP BY stage, measure
