-- Recent paid campaign cohorts with their spend and the reason why they are not in the report.
WITH feed AS (
    SELECT a.install_date, a.app_name, a.platform, t.tier, a.source, a.campaign, a.day, COALESCE(a.cost, 0) AS cost, a.users,
           MAX(a.day) OVER (PARTITION BY a.install_date, a.app_name, a.platform, t.tier, a.source, a.campaign) AS last_day
    FROM attribution a LEFT JOIN country_tiers t ON t.country_code = a.country_code
    WHERE a.install_date >= DATE '2022-11-01' - 185 AND a.source IS DISTINCT FROM 'Organic'
), cohorts AS (
    SELECT install_date, app_name, platform, tier, source, campaign,
           SUM(CASE WHEN day = last_day THEN cost END) AS cost,
           CAST(SUM(CASE WHEN day = last_day THEN users END) AS BIGINT) AS installs,
           BOOL_OR(day IN (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)) AS checked,
           CAST(date_trunc('week', make_date(2021, month(install_date), day(install_date))) AS DATE) AS week
    FROM feed GROUP BY install_date, app_name, platform, tier, source, campaign
)
SELECT install_date, app_name, platform, tier, source, campaign, cost, installs,
       CASE WHEN source IS NULL THEN 'no_source'
            WHEN app_name NOT IN ('hexa_blocks', 'card_solo', 'tile_trio') THEN 'other_app'
            WHEN platform IS NULL OR platform NOT IN ('ios', 'android') THEN 'other_platform'
            WHEN tier IS NULL THEN 'no_tier'
            WHEN NOT checked THEN 'no_checkpoint'
            WHEN NOT EXISTS (SELECT 1 FROM all_targets g WHERE g.install_week = c.week AND g.app_name = c.app_name
                             AND g.platform = c.platform AND g.tier = c.tier) THEN 'no_target'
            WHEN EXISTS (SELECT 1 FROM forecast_report r WHERE r.day = 270 AND isfinite(r.predicted_cumulative_revenue)
                         AND r.install_date = c.install_date AND r.app_name = c.app_name AND r.platform = c.platform
                         AND r.tier = c.tier AND r.source = c.source AND r.campaign IS NOT DISTINCT FROM c.campaign) THEN 'reported'
            ELSE 'no_forecast' END AS status
FROM cohorts c
