-- uses: scoped_visits
SELECT seq, site, year, ppt, tmin, tmean, tmax, dew, vpdmin, vpdmax
FROM scoped_visits LEFT JOIN site_climate USING (site, year)
