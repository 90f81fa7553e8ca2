-- Revenue rows whose install is missing, per install id.
SELECT r.install_pk, COUNT(*) AS rows, SUM(r.revenue) AS revenue, MIN(r.date) AS first_date, MAX(r.date) AS last_date
FROM user_revenue r
WHERE NOT EXISTS (SELECT 1 FROM installs i WHERE i.install_pk = r.install_pk)
GROUP BY r.install_pk
