-- One row per site, year and treatment.
SELECT
    site, year,
    unnest(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']) AS treatment,
    unnest([exterior_fence, entry_fence, interior_fence, lights]) AS flag
FROM site_management
