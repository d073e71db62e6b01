-- uses: staged_exposure
SELECT * EXCLUDE (stage) FROM staged_exposure WHERE stage = 'chick'
