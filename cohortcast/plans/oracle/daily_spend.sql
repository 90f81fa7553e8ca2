-- Paid spend and installs from day-0 feed rows.
SELECT install_date, app_name, platform, source, SUM(cost) AS cost, CAST(SUM(users) AS BIGINT) AS users,
       SUM(cost) / NULLIF(SUM(users), 0) AS cpi
FROM attribution
WHERE day = 0 AND source <> 'Organic'
GROUP BY install_date, app_name, platform, source
