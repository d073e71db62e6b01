-- uses: fate_audit
WITH figures AS (
    SELECT 'last_fate' AS measure, last_fate::DOUBLE AS x, 1 AS nests FROM fate_audit
    UNION ALL SELECT 'prev_fate_sum', prev_fate_sum, 1 FROM fate_audit
    UNION ALL SELECT unnest(['last_fate', 'prev_fate_sum']), NULL, 0
)
SELECT
    measure, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, avg(x) AS mean_value,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value, count(x) AS value_count,
    (sum(nests) - count(x))::BIGINT AS null_count
FROM figures
GROUP BY measure
