-- uses: scoped_visits
SELECT seq, site, year, exterior_fence, entry_fence, interior_fence, lights
FROM scoped_visits LEFT JOIN site_management USING (site, year)
