-- uses: scoped_visits
SELECT * FROM scoped_visits WHERE chick_status IS NOT NULL
