-- uses: audited_visits
SELECT
    nest,
    max(fate_sum) FILTER (is_last) AS last_fate,
    CASE
        WHEN NOT bool_or(fate_sum IS NULL AND NOT is_last) THEN coalesce(sum(fate_sum) FILTER (NOT is_last), 0)
    END::BIGINT AS prev_fate_sum
FROM audited_visits
GROUP BY nest
