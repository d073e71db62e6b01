SELECT
    site, year,
    site IN (SELECT site FROM study_sites) AS listed,
    m.site IS NOT NULL AS has_management,
    c.site IS NOT NULL AS has_climate,
    exterior_fence, entry_fence, interior_fence, lights, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax
FROM site_management AS m FULL JOIN site_climate AS c USING (site, year)
