-- Completed calibration curves, by the step-by-step recurrence F(d) = F(d-1) * rate.
WITH RECURSIVE base AS (
    SELECT w.install_week, w.app_name, w.platform, w.day, w.revenue_cumulative, i.increment
    FROM young_weekly_rollup w
    LEFT JOIN curve_increments i
      ON i.install_week = w.install_week AND i.app_name = w.app_name AND i.platform = w.platform AND i.day = w.day
    WHERE w.install_week >= DATE '2022-08-01' AND w.install_week < DATE '2022-09-01'
), steps AS (
    SELECT install_week, app_name, platform, 0 AS day, CAST(NULL AS DOUBLE) AS f, revenue_cumulative AS c
    FROM base WHERE day = 0
    UNION ALL
    SELECT s.install_week, s.app_name, s.platform, s.day + 1,
           CASE WHEN b.increment IS NOT NULL THEN b.increment
                WHEN s.day + 1 = 1 THEN NULL
                ELSE s.f * (SELECT decay_rate FROM decay_rate) END,
           s.c + CASE WHEN b.increment IS NOT NULL THEN b.increment
                      WHEN s.day + 1 = 1 THEN NULL
                      ELSE s.f * (SELECT decay_rate FROM decay_rate) END
    FROM steps s
    JOIN base b ON b.install_week = s.install_week AND b.app_name = s.app_name
               AND b.platform = s.platform AND b.day = s.day + 1
    WHERE s.day < 270
)
SELECT install_week, app_name, platform, CAST(day AS INTEGER) AS day, c AS revenue_cumulative FROM steps
