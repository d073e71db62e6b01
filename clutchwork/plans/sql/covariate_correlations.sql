-- uses: nest_exposure
WITH variables AS (
    SELECT [
        'julian_day', 'exterior_fence', 'entry_fence', 'interior_fence', 'lights',
        'ppt', 'tmin', 'tmean', 'tmax', 'dew', 'vpdmin', 'vpdmax'
    ] AS names
),
figures AS (
    SELECT
        seq,
        unnest((SELECT names FROM variables)) AS name,
        unnest([
            julian_day, exterior_fence, entry_fence, interior_fence, lights,
            ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax
        ]) AS x
    FROM nest_exposure
    WHERE list_bool_and([isfinite(c) AND c <> 0 FOR c IN [ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax]])
    UNION ALL SELECT NULL, unnest(names), NULL FROM variables
)
SELECT
    a.name AS variable_a,
    b.name AS variable_b,
    count(a.x) AS row_count,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM figures AS a JOIN figures AS b ON a.seq IS NOT DISTINCT FROM b.seq AND a.name < b.name
GROUP BY a.name, b.name
