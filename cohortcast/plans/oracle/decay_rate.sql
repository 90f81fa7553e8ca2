-- Unweighted mean of the curves' mean ratios.
WITH c AS (
    SELECT install_week, app_name, platform, MAX(curve_mean) AS curve_mean
    FROM decay_ratios
    GROUP BY install_week, app_name, platform
)
SELECT AVG(curve_mean) AS decay_rate, COUNT(curve_mean) AS curves FROM c
