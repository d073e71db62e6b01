-- uses: clean_nest_exposure
SELECT row_number() OVER (ORDER BY visit_date, seq) AS visit_number, * FROM clean_nest_exposure WHERE nest = 'UNK'
