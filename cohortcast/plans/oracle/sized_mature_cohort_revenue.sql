-- Mature cohort revenue with the cohort size; cohorts of 50 or fewer installs drop.
SELECT m.install_date, m.install_week, m.app_name, m.platform, m.tier, c.installs, m.day, m.revenue_on_day
FROM mature_cohort_revenue m
JOIN cohort_installs c
  ON c.install_date = m.install_date AND c.app_name = m.app_name AND c.platform = m.platform
 AND c.tier IS NOT DISTINCT FROM m.tier
WHERE c.installs > 50
