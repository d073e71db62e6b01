-- Both exposure tables as reloaded from CSV, without the nests that have no fate in the stage.
-- uses: staged_exposure
WITH reloaded AS (
    SELECT * REPLACE (
        nullif(nullif(trim(nest, ' ' || chr(9)), ''), 'NA') AS nest,
        nullif(nullif(trim(species, ' ' || chr(9)), ''), 'NA') AS species,
        nullif(nullif(trim(site, ' ' || chr(9)), ''), 'NA') AS site
    )
    FROM staged_exposure
)
SELECT * FROM reloaded QUALIFY bool_or(s + p + a + w + f + u = 1) OVER (PARTITION BY stage, nest)
