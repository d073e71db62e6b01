-- uses: judged_visits, loss_causes
WITH marked AS (
    SELECT
        *,
        coalesce(status IN (SELECT status FROM loss_causes) OR chick_status = 'Fledged', false) AS terminal
    FROM judged_visits
),
checked AS (
    SELECT
        *,
        [
            CASE
                WHEN NOT terminal AND bool_or(terminal) OVER (PARTITION BY nest, stage ORDER BY visit_date, seq)
                THEN 'after_fate'
            END,
            CASE
                WHEN stage = 'nest' AND bool_or(stage = 'chick') OVER (PARTITION BY nest ORDER BY visit_date, seq)
                THEN 'stage_regression'
            END,
            CASE WHEN max(visit_date) OVER (PARTITION BY nest ORDER BY seq) > visit_date THEN 'late_entry' END
        ] AS anomalies
    FROM marked
)
SELECT * FROM (SELECT seq, unnest(anomalies) AS anomaly, nest, stage, visit_date FROM checked) WHERE anomaly IS NOT NULL
