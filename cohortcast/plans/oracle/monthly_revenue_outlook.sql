-- Expected revenue per month and app, from one row per cohort and coming day.
WITH good AS (
    SELECT r.*, MAX(CASE WHEN actual_cumulative_revenue IS NOT NULL THEN day END) OVER v AS m,
           MAX(CASE WHEN day = 270 THEN predicted_cumulative_revenue END) OVER v AS final
    FROM forecast_report r
    WINDOW v AS (PARTITION BY install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs)
), latest AS (
    SELECT *, MAX(m) OVER c AS latest_m,
           DENSE_RANK() OVER (ORDER BY install_date, app_name, platform, tier, source, campaign, campaign_type, network_group) AS id
    FROM good WHERE isfinite(final)
    WINDOW c AS (PARTITION BY install_date, app_name, platform, tier, source, campaign, campaign_type, network_group)
), points AS (
    SELECT id, install_date, app_name, day,
           CASE WHEN day = m THEN actual_cumulative_revenue ELSE predicted_cumulative_revenue END AS v
    FROM latest WHERE m = latest_m AND day >= m
), pieces AS (
    SELECT *, LEAD(day) OVER w AS next_day, LEAD(v) OVER w AS next_v
    FROM points WHERE v IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY day)
), days AS (
    SELECT id, app_name, install_date + CAST(UNNEST(generate_series(day + 1, next_day)) AS INTEGER) AS earned,
           (next_v - v) / (next_day - day) AS revenue
    FROM pieces WHERE next_day IS NOT NULL
)
SELECT CAST(date_trunc('month', earned) AS DATE) AS month, app_name,
       ROUND(SUM(revenue), 2) AS expected_revenue, COUNT(DISTINCT id) AS cohorts
FROM days WHERE earned >= DATE '2022-11-01'
GROUP BY ALL
