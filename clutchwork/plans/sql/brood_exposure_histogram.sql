-- uses: brood_proportions
WITH spread AS (
    SELECT min(exposure) AS low, max(exposure) AS high, (high - low) / ceil(log2(greatest(count(*), 1)) + 1) AS rough
    FROM brood_proportions
    HAVING count(*) > 0
),
widths AS (
    -- Widths are in thousandths of a day, so that edges can be compared exactly.
    SELECT low, high, 'weekly' AS binning, 7000::BIGINT AS width FROM spread
    UNION ALL
    SELECT
        low, high, 'auto',
        1000 * CASE
            WHEN rough = 0 THEN 1
            WHEN round(rough / unit, 9) <= 1.4 THEN unit
            WHEN round(rough / unit, 9) <= 2.8 THEN 2 * unit
            WHEN round(rough / unit, 9) <= 7 THEN 5 * unit
            ELSE 10 * unit
        END
    FROM (SELECT *, pow(10, floor(log10(nullif(rough, 0)))) AS unit FROM spread)
),
bins AS (
    SELECT
        binning, width, floor(low * 1000.0 / width)::BIGINT AS skipped,
        unnest(generate_series(1, greatest(ceil(high * 1000.0 / width)::BIGINT - skipped, 1))) AS bin
    FROM widths
),
edges AS (
    SELECT binning, bin, (skipped + bin - 1) * width / 1000 AS lower_edge, (skipped + bin) * width / 1000 AS upper_edge
    FROM bins
)
SELECT binning, bin::INT AS bin, lower_edge, upper_edge, count(exposure) AS broods
FROM edges
LEFT JOIN brood_proportions ON exposure > if(bin = 1, -1, lower_edge) AND exposure <= upper_edge
GROUP BY ALL
