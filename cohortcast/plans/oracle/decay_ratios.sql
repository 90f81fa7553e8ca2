-- Ratios of consecutive increments from age 22 on, with each curve's mean.
WITH r AS (
    SELECT install_week, app_name, platform, day,
           increment / LAG(increment) OVER (PARTITION BY install_week, app_name, platform ORDER BY day) AS ratio
    FROM curve_increments
)
SELECT install_week, app_name, platform, day, ratio,
       AVG(ratio) OVER (PARTITION BY install_week, app_name, platform) AS curve_mean
FROM r
WHERE day >= 22
