-- uses: scoped_visits
WITH winners AS (
    SELECT *
    FROM climate_revisions
    QUALIFY row_number() OVER (PARTITION BY site, year ORDER BY released_at DESC, revision_id DESC) = 1
)
SELECT
    seq, stage, nest, site, year,
    coalesce(nullif(COLUMNS(['ppt', 'tmin', 'tmean', 'tmax', 'dew', 'vpdmin', 'vpdmax']), 'NaN'::DOUBLE), 0),
    NOT EXISTS (SELECT 1 FROM site_climate AS c WHERE c.site = v.site AND c.year = v.year) AS was_missing
FROM scoped_visits AS v JOIN winners USING (site, year)
