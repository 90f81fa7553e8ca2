-- Daily revenue per app counting rows loaded before midnight UTC four days after their date.
SELECT r.date, i.app_name,
       SUM(CASE WHEN r.loaded_at < CAST(r.date + 4 AS TIMESTAMPTZ) THEN r.revenue END) AS revenue,
       COUNT(CASE WHEN r.loaded_at < CAST(r.date + 4 AS TIMESTAMPTZ) THEN 1 END) AS rows,
       COUNT(CASE WHEN r.loaded_at >= CAST(r.date + 4 AS TIMESTAMPTZ) THEN 1 END) AS dropped
FROM user_revenue r
JOIN installs i ON i.install_pk = r.install_pk
GROUP BY r.date, i.app_name
