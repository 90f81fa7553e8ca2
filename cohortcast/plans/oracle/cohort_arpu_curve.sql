-- Cumulative revenue per paid install by sized daily cohort and age, mature and young apps.
WITH sized AS (
    SELECT * FROM sized_mature_cohort_revenue UNION ALL SELECT * FROM sized_recent_cohort_revenue
), cohorts AS (
    SELECT DISTINCT install_date, install_week, app_name, platform, tier, installs FROM sized
    WHERE install_date < DATE '2022-11-01'
), spine AS (
    SELECT c.*, CAST(UNNEST(generate_series(0, LEAST(270, (DATE '2022-11-01' - c.install_date) - 1))) AS INTEGER) AS day
    FROM cohorts c
)
SELECT s.install_date, s.app_name, s.platform, s.tier, s.installs, s.day,
       SUM(COALESCE(r.revenue_on_day, 0)) OVER (
           PARTITION BY s.install_date, s.app_name, s.platform, s.tier
           ORDER BY s.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / s.installs AS arpu
FROM spine s
LEFT JOIN sized r
  ON r.install_date = s.install_date AND r.app_name = s.app_name AND r.platform = s.platform
 AND r.tier IS NOT DISTINCT FROM s.tier AND r.day = s.day
