-- Young daily cohort curves (known tiers) summed to week and platform for ages 0..270.
WITH cohorts AS (
    SELECT DISTINCT install_date, install_week, app_name, platform, tier, installs
    FROM sized_recent_cohort_revenue
    WHERE install_date < DATE '2022-11-01' AND tier IS NOT NULL
), spine AS (
    SELECT c.*, CAST(UNNEST(generate_series(0, LEAST(270, (DATE '2022-11-01' - c.install_date) - 1))) AS INTEGER) AS day
    FROM cohorts c
), daily AS (
    SELECT s.install_week, s.app_name, s.platform, s.day,
           SUM(COALESCE(r.revenue_on_day, 0)) OVER (
               PARTITION BY s.install_date, s.app_name, s.platform, s.tier
               ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM spine s
    LEFT JOIN sized_recent_cohort_revenue r
      ON r.install_date = s.install_date AND r.app_name = s.app_name AND r.platform = s.platform
     AND r.tier = s.tier AND r.day = s.day
), weekly AS (
    SELECT install_week, app_name, platform, day, SUM(c) AS v FROM daily
    GROUP BY install_week, app_name, platform, day
), groups AS (
    SELECT install_week, app_name, platform, CAST(UNNEST(generate_series(0, 270)) AS INTEGER) AS day
    FROM (SELECT DISTINCT install_week, app_name, platform FROM weekly)
)
SELECT g.install_week, g.app_name, g.platform, g.day, COALESCE(w.v, 0) AS revenue_cumulative
FROM groups g
LEFT JOIN weekly w ON w.install_week = g.install_week AND w.app_name = g.app_name
                  AND w.platform = g.platform AND w.day = g.day
