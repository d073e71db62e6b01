-- uses: assessed_broods
SELECT
    nest, species, site, technique, first_date, last_date, julian_day, exposure, max_chicks, proportion, prop_flag,
    year, coalesce(COLUMNS(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']), 0)
FROM assessed_broods LEFT JOIN site_management USING (site, year)
WHERE final_status = 'Fledged'
