-- Weekly ratio-of-sums growth multipliers for mature apps (known tiers only).
WITH s AS (
    SELECT install_week, app_name, platform, tier, day, SUM(revenue_cumulative) AS v
    FROM dense_cumulative_curve
    WHERE tier IS NOT NULL
    GROUP BY install_week, app_name, platform, tier, day
), g AS (
    SELECT DISTINCT install_week, app_name, platform, tier, UNNEST([1, 3, 7, 14, 30, 60, 90, 120, 150, 180]) AS day
    FROM s
)
SELECT g.install_week, g.app_name, g.platform, g.tier, CAST(g.day AS INTEGER) AS day,
       COALESCE(h.v, 0) / NULLIF(COALESCE(d.v, 0), 0) AS growth
FROM g
LEFT JOIN s d ON d.install_week = g.install_week AND d.app_name = g.app_name AND d.platform = g.platform
             AND d.tier = g.tier AND d.day = g.day
LEFT JOIN s h ON h.install_week = g.install_week AND h.app_name = g.app_name AND h.platform = g.platform
             AND h.tier = g.tier AND h.day = 270
