-- Paid installs per daily cohort from the feed's install-day rows.
SELECT a.install_date, a.app_name, a.platform, t.tier, CAST(SUM(a.users) AS BIGINT) AS installs
FROM attribution a
LEFT JOIN country_tiers t ON t.country_code = a.country_code
WHERE a.day = 0
  AND a.install_date >= DATE '2021-04-01'
  AND a.app_name IN ('hexa_blocks', 'card_solo', 'tile_trio')
  AND a.platform IN ('ios', 'android')
  AND a.source <> 'Organic'
GROUP BY a.install_date, a.app_name, a.platform, t.tier
