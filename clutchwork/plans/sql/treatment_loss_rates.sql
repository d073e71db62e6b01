-- uses: staged_exposure
WITH totals AS (
    SELECT
        stage, exterior_fence, entry_fence, interior_fence, lights,
        unnest(['predation', 'abandoned', 'weather', 'flooded', 'unknown']) AS cause,
        sum(exposure)::BIGINT AS exposure_days,
        unnest([sum(p), sum(a), sum(w), sum(f), sum(u)])::BIGINT AS losses
    FROM staged_exposure
    GROUP BY stage, exterior_fence, entry_fence, interior_fence, lights
    HAVING sum(exposure) > 0
)
SELECT
    *,
    losses / exposure_days AS daily_rate,
    daily_rate / nullif(
        max(daily_rate) FILTER ([exterior_fence, entry_fence, interior_fence, lights] = [0, 0, 0, 0])
            OVER (PARTITION BY stage, cause),
        0
    ) AS rate_ratio
FROM totals
