-- The archived egg-stage rows that survive cleaning, in order within their nests.
-- uses: uncensored_archive
SELECT
    seq, nest, species, site, visit_date, exposure,
    row_number() OVER (PARTITION BY nest ORDER BY visit_date NULLS LAST, seq) AS visit_number,
    s::BIGINT + p + a + w + f + u AS fate_sum,
    visit_number = count(*) OVER (PARTITION BY nest) AS is_last
FROM uncensored_archive
WHERE stage = 'nest'
