-- uses: scoped_visits
SELECT
    nest,
    visit_date,
    count(*) AS visits,
    count(DISTINCT (nest_status, chick_status, n_15day, n_fledge_age)) AS versions,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    last(COLUMNS(['nest_status', 'chick_status']) ORDER BY seq)
FROM scoped_visits
GROUP BY nest, visit_date
HAVING count(*) > 1
