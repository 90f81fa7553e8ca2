-- Multipliers to day 270 on the completed calibration curves.
WITH cp AS (SELECT UNNEST([1, 3, 7, 14, 30, 60, 90, 120, 150, 180]) AS day)
SELECT d.install_week, d.app_name, d.platform, CAST(d.day AS INTEGER) AS day,
       h.revenue_cumulative / NULLIF(d.revenue_cumulative, 0) AS growth
FROM curve_completion d
JOIN cp ON cp.day = d.day
JOIN curve_completion h ON h.install_week = d.install_week AND h.app_name = d.app_name
                       AND h.platform = d.platform AND h.day = 270
