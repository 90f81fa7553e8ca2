-- Cost, installs and cumulative revenue per recent paid campaign cohort and checkpoint.
SELECT a.install_date,
       CAST(date_trunc('week', a.install_date) AS DATE) AS install_week,
       a.app_name, a.platform, t.tier, a.source, a.campaign, g.network_group, ct.campaign_type,
       SUM(COALESCE(a.cost, 0)) AS cost,
       CAST(SUM(a.users) AS BIGINT) AS installs,
       a.day,
       SUM(COALESCE(a.rev_open, 0) + COALESCE(a.rev_ads, 0) + COALESCE(a.rev_store, 0)
           + COALESCE(a.rev_purchase, 0) + COALESCE(a.rev_coins, 0)) AS revenue_cumulative
FROM attribution a
LEFT JOIN country_tiers t ON t.country_code = a.country_code
LEFT JOIN campaign_types ct ON ct.campaign = a.campaign AND ct.source = a.source
LEFT JOIN network_groups g ON g.campaign = a.campaign AND g.source = a.source
WHERE a.install_date >= DATE '2022-11-01' - 185
  AND a.app_name IN ('hexa_blocks', 'card_solo', 'tile_trio')
  AND a.platform IN ('ios', 'android')
  AND a.source <> 'Organic'
  AND a.day IN (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)
GROUP BY a.install_date, a.app_name, a.platform, t.tier, a.source, a.campaign, g.network_group,
         ct.campaign_type, a.day
