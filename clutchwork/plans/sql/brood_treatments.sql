-- uses: assessed_broods
SELECT nest, site, first_date, year, exterior_fence, entry_fence, interior_fence, lights
FROM assessed_broods LEFT JOIN site_management USING (site, year)
