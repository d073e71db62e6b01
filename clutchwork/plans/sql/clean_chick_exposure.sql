-- uses: clean_staged_exposure
SELECT * EXCLUDE (stage) FROM clean_staged_exposure WHERE stage = 'chick'
