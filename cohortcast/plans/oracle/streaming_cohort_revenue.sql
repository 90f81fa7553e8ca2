-- Revenue and rows per paid cohort and age over the whole revenue table.
SELECT i.install_date, i.app_name, i.platform, t.tier, CAST(r.date - i.install_date AS INTEGER) AS day,
       SUM(r.revenue) AS revenue, COUNT(*) AS events
FROM user_revenue r
JOIN installs i ON i.install_pk = r.install_pk
LEFT JOIN country_tiers t ON t.country_code = i.country_code
WHERE i.app_name IN ('hexa_blocks', 'card_solo', 'tile_trio') AND i.platform IN ('ios', 'android')
  AND i.source <> 'Organic'
GROUP BY i.install_date, i.app_name, i.platform, t.tier, r.date
