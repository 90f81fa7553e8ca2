-- Rows and revenue by whole days between the earning date and loading (UTC).
SELECT CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) - CAST(date - DATE '1970-01-01' AS INTEGER) AS lateness,
       COUNT(*) AS rows, SUM(revenue) AS revenue
FROM user_revenue
GROUP BY 1
