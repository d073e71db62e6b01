-- uses: stage_outcomes
WITH risk AS (
    SELECT
        stage, species, exposure AS days,
        (sum(count(*)) OVER (PARTITION BY stage, species ORDER BY exposure DESC))::BIGINT AS at_risk,
        count(*) FILTER (failed) AS losses,
        count(*) FILTER (NOT failed) AS exits
    FROM stage_outcomes
    GROUP BY stage, species, exposure
)
SELECT *, product(1 - losses / at_risk) OVER (PARTITION BY stage, species ORDER BY days) AS survival FROM risk
