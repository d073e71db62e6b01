WITH measures AS (
    SELECT ['exposure', 'julian_day', 'ppt', 'tmin', 'tmean', 'tmax', 'dew', 'vpdmin', 'vpdmax'] AS names
),
figures AS (
    SELECT
        unnest((SELECT names FROM measures)) AS measure,
        unnest([exposure, julian_day, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax]) AS x,
        1 AS visits
    FROM exposure_archive
    UNION ALL SELECT unnest(names), NULL, 0 FROM measures
)
SELECT
    measure, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, avg(x) AS mean_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(x) AS value_count,
    (sum(visits) - count(x))::BIGINT AS null_count, count(*) FILTER (x = 0) AS zero_count
FROM figures
GROUP BY measure
