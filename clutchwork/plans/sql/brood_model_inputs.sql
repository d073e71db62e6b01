-- uses: brood_proportions
SELECT
    nest,
    proportion,
    CASE proportion WHEN 0 THEN 'zero' WHEN 1 THEN 'one' ELSE 'between' END AS response_part,
    dense_rank() OVER (ORDER BY species NULLS LAST) AS species_index,
    dense_rank() OVER (ORDER BY site NULLS LAST) AS site_index,
    (dense_rank() OVER (ORDER BY year))::INT AS year_index,
    coalesce((julian_day - avg(julian_day) OVER ()) / nullif(stddev_samp(julian_day) OVER (), 0), 0) AS z_julian_day,
    coalesce((exposure - avg(exposure) OVER ()) / nullif(stddev_samp(exposure) OVER (), 0), 0) AS z_exposure,
    exterior_fence, entry_fence, interior_fence, lights
FROM brood_proportions
