-- Young multipliers with a decay rate per platform and tier, by the step-by-step recurrence.
WITH RECURSIVE cohorts AS (
    SELECT DISTINCT install_date, install_week, platform, tier FROM sized_recent_cohort_revenue
    WHERE install_week >= DATE '2022-08-01' AND install_week < DATE '2022-09-01' AND tier IS NOT NULL
), ages AS (
    SELECT c.*, d.day FROM cohorts c, (SELECT CAST(UNNEST(generate_series(0, 270)) AS INTEGER) AS day) d
), curve AS (
    SELECT a.install_week, a.platform, a.tier, a.day,
           COALESCE(SUM(CAST(r.revenue_on_day AS DECIMAL(38, 12))), 0) AS v
    FROM ages a LEFT JOIN sized_recent_cohort_revenue r
      ON r.install_date = a.install_date AND r.platform = a.platform AND r.tier = a.tier AND r.day BETWEEN 0 AND a.day
     AND a.day < DATE '2022-11-01' - a.install_date
    GROUP BY a.install_week, a.platform, a.tier, a.day
), increments AS (
    SELECT *, CAST(v - LAG(v) OVER (PARTITION BY install_week, platform, tier ORDER BY day) AS DOUBLE) AS diff FROM curve
), ratios AS (
    SELECT *, CASE WHEN diff > 0 THEN diff END
              / LAG(CASE WHEN diff > 0 THEN diff END) OVER (PARTITION BY install_week, platform, tier ORDER BY day) AS ratio
    FROM increments
), rates AS (
    SELECT platform, tier, AVG(mean) AS rate
    FROM (SELECT install_week, platform, tier, AVG(ratio) AS mean FROM ratios WHERE day >= 22 GROUP BY ALL) GROUP BY ALL
), steps AS (
    SELECT install_week, platform, tier, day, CAST(NULL AS DOUBLE) AS f, CAST(v AS DOUBLE) AS c FROM increments WHERE day = 0
    UNION ALL
    SELECT i.install_week, i.platform, i.tier, i.day,
           CASE WHEN i.diff > 0 THEN i.diff ELSE s.f * r.rate END,
           s.c + CASE WHEN i.diff > 0 THEN i.diff ELSE s.f * r.rate END
    FROM steps s
    JOIN increments i ON i.install_week = s.install_week AND i.platform = s.platform AND i.tier = s.tier AND i.day = s.day + 1
    LEFT JOIN rates r ON r.platform = s.platform AND r.tier = s.tier
), levels AS (
    SELECT d.platform, d.tier, d.day, AVG(CASE WHEN isfinite(h.c / NULLIF(d.c, 0)) THEN h.c / d.c END) AS level
    FROM steps d JOIN steps h ON h.install_week = d.install_week AND h.platform = d.platform AND h.tier = d.tier AND h.day = 270
    GROUP BY ALL
), everywhere AS (
    SELECT * REPLACE (CASE WHEN isfinite(growth) THEN growth END AS growth) FROM young_app_targets
)
SELECT y.install_week, y.app_name, y.platform, y.tier, y.day, l.level * s.seasonal_index AS growth,
       y.growth AS growth_global, l.level * s.seasonal_index / NULLIF(y.growth, 0) AS ratio
FROM everywhere y
JOIN seasonal_index s ON s.install_week = y.install_week AND s.platform = y.platform AND s.tier = y.tier AND s.day = y.day
LEFT JOIN levels l ON l.platform = y.platform AND l.tier = y.tier AND l.day = y.day
