-- Scoped visits with everything that their place in a history implies.
-- uses: scoped_visits, loss_causes
WITH placed AS (
    SELECT
        *,
        CASE stage WHEN 'chick' THEN chick_status ELSE nest_status END AS status,
        coalesce(visit_date - lag(visit_date) OVER history, 0)::INT AS exposure,
        row_number() OVER history = count(*) OVER (PARTITION BY nest, stage) AS is_last,
        bool_or(stage = 'chick') OVER (PARTITION BY nest) AS ever_chick
    FROM scoped_visits
    WINDOW history AS (PARTITION BY nest, stage ORDER BY visit_date, seq)
),
recorded AS (
    SELECT
        placed.*,
        (sum(exposure) OVER (PARTITION BY nest, stage ORDER BY visit_date, seq))::INT AS total_exposure,
        CASE
            WHEN NOT is_last THEN 'censored'
            WHEN stage = 'nest' AND ever_chick THEN 'hatch'
            WHEN chick_status = 'Fledged' THEN 'success'
            ELSE coalesce(cause, 'censored')
        END AS recorded_outcome
    FROM placed LEFT JOIN loss_causes USING (status)
)
SELECT
    *,
    CASE
        WHEN stage = 'chick' AND recorded_outcome = 'unknown'
            AND total_exposure > CASE species WHEN 'PIPL' THEN 27 WHEN 'LETE' THEN 20 END THEN 'success'
        ELSE recorded_outcome
    END AS outcome
FROM recorded
