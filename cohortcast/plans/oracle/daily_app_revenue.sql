-- Revenue, rows and earning installs per day and app (NULL app for unknown installs).
SELECT r.date, i.app_name, SUM(r.revenue) AS revenue, COUNT(*) AS events, COUNT(DISTINCT r.install_pk) AS installs_earning
FROM user_revenue r
LEFT JOIN installs i ON i.install_pk = r.install_pk
GROUP BY r.date, i.app_name
