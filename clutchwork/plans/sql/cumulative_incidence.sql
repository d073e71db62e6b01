-- uses: stage_outcomes
WITH risk AS (
    SELECT
        stage, species, exposure,
        (sum(count(*)) OVER (PARTITION BY stage, species ORDER BY exposure DESC))::BIGINT AS at_risk,
        count(*) FILTER (outcome <> 'censored') AS any_events
    FROM stage_outcomes
    GROUP BY stage, species, exposure
),
still_going AS (
    SELECT
        *,
        coalesce(product(1 - any_events / at_risk) OVER (
            PARTITION BY stage, species ORDER BY exposure ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS event_free
    FROM risk
),
endings AS (
    SELECT stage, species, outcome, exposure AS days, count(*) AS events
    FROM stage_outcomes
    WHERE outcome <> 'censored'
    GROUP BY ALL
)
SELECT
    e.stage, e.species, outcome, days, at_risk, events,
    sum(event_free * events / at_risk) OVER (PARTITION BY e.stage, e.species, outcome ORDER BY days) AS incidence
FROM endings AS e
JOIN still_going AS s ON e.stage = s.stage AND e.species IS NOT DISTINCT FROM s.species AND days = exposure
