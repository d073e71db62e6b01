-- uses: clean_staged_exposure
WITH intervals AS (
    SELECT * FROM clean_staged_exposure WHERE exposure > 0
),
predictors AS (
    UNPIVOT (
        SELECT seq, stage, julian_day::DOUBLE AS julian_day, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax FROM intervals
    )
    ON COLUMNS(* EXCLUDE (seq, stage)) INTO NAME predictor VALUE x
),
standardised AS (
    SELECT
        seq,
        'z_' || predictor AS predictor,
        if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0)) AS z
    FROM predictors
    WINDOW w AS (PARTITION BY stage, predictor)
),
z_scores AS (
    PIVOT standardised
    ON predictor IN ('z_julian_day', 'z_ppt', 'z_tmin', 'z_tmean', 'z_tmax', 'z_dew', 'z_vpdmin', 'z_vpdmax')
    USING first(z)
)
SELECT
    seq,
    stage,
    dense_rank() OVER (PARTITION BY stage ORDER BY nest NULLS LAST) AS nest_index,
    dense_rank() OVER (PARTITION BY stage ORDER BY site NULLS LAST) AS site_index,
    (dense_rank() OVER (PARTITION BY stage ORDER BY year))::INT AS year_index,
    exposure,
    1 + p + 2 * a + 3 * w + 4 * f + 5 * u AS response,
    z_scores.* EXCLUDE (seq)
FROM intervals JOIN z_scores USING (seq)
