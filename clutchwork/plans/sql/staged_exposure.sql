-- The exposure tables of both stages, one below the other.
-- uses: visit_intervals, visit_treatments, visit_fate_marks, filled_visit_climate
SELECT
    seq, v.stage, v.nest, species, v.site, v.year, technique, visit_date, julian_day, exposure,
    coalesce(COLUMNS(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']), 0),
    s, p, a, w, f, u, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax
FROM visit_intervals AS v
JOIN visit_treatments USING (seq)
JOIN visit_fate_marks USING (seq)
JOIN filled_visit_climate USING (seq)
