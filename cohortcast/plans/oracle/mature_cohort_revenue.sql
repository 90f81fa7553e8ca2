-- Revenue per mature-app daily cohort and age.
SELECT i.install_date,
       CAST(date_trunc('week', i.install_date) AS DATE) AS install_week,
       i.app_name, i.platform, t.tier,
       CAST(r.date - i.install_date AS INTEGER) AS day,
       SUM(r.revenue) AS revenue_on_day
FROM user_revenue r
JOIN installs i ON i.install_pk = r.install_pk
LEFT JOIN country_tiers t ON t.country_code = i.country_code
WHERE i.install_date >= DATE '2021-04-01'
  AND i.install_date < DATE '2022-11-01' - 270
  AND i.app_name IN ('hexa_blocks', 'card_solo')
  AND i.platform IN ('ios', 'android')
  AND i.source <> 'Organic'
GROUP BY i.install_date, i.app_name, i.platform, t.tier, r.date
