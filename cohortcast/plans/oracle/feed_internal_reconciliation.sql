-- Feed against internal installs and 7-day revenue per daily paid cohort.
WITH f AS (
    SELECT a.install_date, a.app_name, a.platform, t.tier,
           SUM(CASE WHEN a.day = 0 THEN a.users END) AS feed_installs,
           SUM(CASE WHEN a.day = 7 THEN COALESCE(a.rev_open, 0) + COALESCE(a.rev_ads, 0) + COALESCE(a.rev_store, 0)
                                      + COALESCE(a.rev_purchase, 0) + COALESCE(a.rev_coins, 0) END) AS feed_revenue_7
    FROM attribution a
    LEFT JOIN country_tiers t ON t.country_code = a.country_code
    WHERE a.day IN (0, 7) AND a.install_date >= DATE '2021-04-01'
      AND a.app_name IN ('hexa_blocks', 'card_solo', 'tile_trio') AND a.platform IN ('ios', 'android')
      AND a.source <> 'Organic'
    GROUP BY a.install_date, a.app_name, a.platform, t.tier
), inst AS (
    SELECT i.install_pk, i.install_date, i.app_name, i.platform, t.tier
    FROM installs i
    LEFT JOIN country_tiers t ON t.country_code = i.country_code
    WHERE i.install_date >= DATE '2021-04-01'
      AND i.app_name IN ('hexa_blocks', 'card_solo', 'tile_trio') AND i.platform IN ('ios', 'android')
      AND i.source <> 'Organic'
), rev AS (
    SELECT r.install_pk, SUM(r.revenue) AS rev7
    FROM user_revenue r JOIN inst i ON i.install_pk = r.install_pk
    WHERE r.date - i.install_date BETWEEN 0 AND 7
    GROUP BY r.install_pk
), n AS (
    SELECT i.install_date, i.app_name, i.platform, i.tier, COUNT(*) AS internal_installs, SUM(rev.rev7) AS internal_revenue_7
    FROM inst i LEFT JOIN rev ON rev.install_pk = i.install_pk
    GROUP BY i.install_date, i.app_name, i.platform, i.tier
)
SELECT COALESCE(f.install_date, n.install_date) AS install_date,
       COALESCE(f.app_name, n.app_name) AS app_name,
       COALESCE(f.platform, n.platform) AS platform,
       COALESCE(f.tier, n.tier) AS tier,
       CAST(f.feed_installs AS BIGINT) AS feed_installs,
       n.internal_installs,
       CAST(f.feed_installs - n.internal_installs AS BIGINT) AS install_gap,
       f.feed_revenue_7, n.internal_revenue_7
FROM f FULL OUTER JOIN n
  ON f.install_date = n.install_date AND f.app_name = n.app_name AND f.platform = n.platform
 AND f.tier IS NOT DISTINCT FROM n.tier
