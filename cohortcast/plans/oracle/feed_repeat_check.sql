-- Feed rows repeated with every column equal, per install date.
SELECT install_date, COUNT(*) AS repeated_groups, SUM(n - 1) AS extra_rows, SUM(users * (n - 1)) AS extra_users
FROM (
    SELECT install_date, app_name, platform, country_code, source, campaign, day, users, cost,
           rev_open, rev_ads, rev_store, rev_purchase, rev_coins, COUNT(*) AS n
    FROM attribution
    GROUP BY install_date, app_name, platform, country_code, source, campaign, day, users, cost,
             rev_open, rev_ads, rev_store, rev_purchase, rev_coins
    HAVING COUNT(*) > 1
) r
GROUP BY install_date
