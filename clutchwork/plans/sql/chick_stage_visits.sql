-- uses: scoped_visits
SELECT * FROM scoped_visits WHERE stage = 'chick'
