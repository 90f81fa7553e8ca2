-- Mature cumulative revenue per install by week and platform at the checkpoints and day 270.
WITH c AS (
    SELECT install_date, install_week, app_name, platform, tier, installs,
           MAX(CASE WHEN day = 1 THEN revenue_cumulative END) AS d1,
           MAX(CASE WHEN day = 3 THEN revenue_cumulative END) AS d3,
           MAX(CASE WHEN day = 7 THEN revenue_cumulative END) AS d7,
           MAX(CASE WHEN day = 14 THEN revenue_cumulative END) AS d14,
           MAX(CASE WHEN day = 30 THEN revenue_cumulative END) AS d30,
           MAX(CASE WHEN day = 60 THEN revenue_cumulative END) AS d60,
           MAX(CASE WHEN day = 90 THEN revenue_cumulative END) AS d90,
           MAX(CASE WHEN day = 120 THEN revenue_cumulative END) AS d120,
           MAX(CASE WHEN day = 150 THEN revenue_cumulative END) AS d150,
           MAX(CASE WHEN day = 180 THEN revenue_cumulative END) AS d180,
           MAX(CASE WHEN day = 270 THEN revenue_cumulative END) AS d270
    FROM dense_cumulative_curve
    GROUP BY install_date, install_week, app_name, platform, tier, installs
)
SELECT install_week, app_name, platform, CAST(SUM(installs) AS BIGINT) AS installs,
       SUM(d1) / SUM(installs) AS ltv_1, SUM(d3) / SUM(installs) AS ltv_3, SUM(d7) / SUM(installs) AS ltv_7,
       SUM(d14) / SUM(installs) AS ltv_14, SUM(d30) / SUM(installs) AS ltv_30, SUM(d60) / SUM(installs) AS ltv_60,
       SUM(d90) / SUM(installs) AS ltv_90, SUM(d120) / SUM(installs) AS ltv_120,
       SUM(d150) / SUM(installs) AS ltv_150, SUM(d180) / SUM(installs) AS ltv_180,
       SUM(d270) / SUM(installs) AS ltv_270
FROM c
GROUP BY install_week, app_name, platform
