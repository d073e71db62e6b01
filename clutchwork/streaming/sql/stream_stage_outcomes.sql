-- uses: stage_outcomes
SELECT * FROM stage_outcomes
