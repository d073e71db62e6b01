-- uses: loss_causes, stage_outcomes
WITH legend AS (
    SELECT cause AS outcome, mark FROM loss_causes UNION SELECT unnest(['hatch', 'success']), 's'
)
SELECT outcome, mark, count(stage) AS histories FROM legend LEFT JOIN stage_outcomes USING (outcome) GROUP BY ALL
