-- Range of day-270 revenue per reported cohort, from the misses of older campaigns.
WITH history AS (
    SELECT a.install_date, CAST(date_trunc('week', a.install_date) AS DATE) AS install_week, a.app_name, a.platform, t.tier,
           a.source, a.campaign, a.day,
           SUM(COALESCE(a.rev_open, 0) + COALESCE(a.rev_ads, 0) + COALESCE(a.rev_store, 0)
               + COALESCE(a.rev_purchase, 0) + COALESCE(a.rev_coins, 0)) AS r
    FROM attribution a LEFT JOIN country_tiers t USING (country_code)
    WHERE a.app_name IN ('hexa_blocks', 'card_solo') AND a.platform IN ('ios', 'android') AND a.source <> 'Organic'
      AND a.install_date >= DATE '2021-04-01'
    GROUP BY ALL
), range AS (
    SELECT e.day, quantile_cont(l.r / (e.r * m.growth), 0.1) AS low, quantile_cont(l.r / (e.r * m.growth), 0.9) AS high
    FROM history e
    JOIN history l ON l.day = 270 AND l.install_date = e.install_date AND l.app_name = e.app_name AND l.platform = e.platform
                  AND l.tier = e.tier AND l.source = e.source AND l.campaign IS NOT DISTINCT FROM e.campaign
    JOIN mature_targets m ON m.install_week = e.install_week AND m.app_name = e.app_name AND m.platform = e.platform
                         AND m.tier = e.tier AND m.day = e.day
    WHERE e.r > 0 AND m.growth > 0
    GROUP BY e.day
), cohorts AS (
    SELECT install_date, app_name, platform, tier, source, campaign, campaign_type, network_group, cost, installs,
           MAX(CASE WHEN actual_cumulative_revenue IS NOT NULL THEN day END) AS latest_day,
           MAX(CASE WHEN day = 270 THEN predicted_cumulative_revenue END) AS predicted_270
    FROM forecast_report GROUP BY ALL
), latest AS (
    SELECT * FROM cohorts WHERE isfinite(predicted_270)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY install_date, app_name, platform, tier, source, campaign, campaign_type, network_group
                               ORDER BY latest_day DESC) = 1
)
SELECT c.*, predicted_270 * low AS low_270, predicted_270 * high AS high_270,
       CASE WHEN predicted_270 * low >= cost THEN 'pays_back' WHEN predicted_270 * high < cost THEN 'loses' ELSE 'open' END AS verdict
FROM latest c LEFT JOIN range r ON r.day = c.latest_day
