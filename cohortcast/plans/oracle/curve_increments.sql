-- Positive daily increments of the calibration-week curves (flat: within 1e-10 of the level).
WITH d AS (
    SELECT install_week, app_name, platform, day,
           revenue_cumulative - LAG(revenue_cumulative) OVER w AS diff,
           GREATEST(ABS(revenue_cumulative), ABS(LAG(revenue_cumulative) OVER w)) AS level
    FROM young_weekly_rollup
    WHERE install_week >= DATE '2022-08-01' AND install_week < DATE '2022-09-01'
    WINDOW w AS (PARTITION BY install_week, app_name, platform ORDER BY day)
)
SELECT install_week, app_name, platform, day, CASE WHEN diff > level * 1e-10 THEN diff END AS increment
FROM d
WHERE day >= 1
