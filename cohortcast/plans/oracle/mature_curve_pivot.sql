-- Dense mature curves at the checkpoints and day 270, one row per cohort.
SELECT install_date, install_week, app_name, platform, tier, installs,
       MAX(CASE WHEN day = 1 THEN revenue_cumulative END) AS day_1,
       MAX(CASE WHEN day = 3 THEN revenue_cumulative END) AS day_3,
       MAX(CASE WHEN day = 7 THEN revenue_cumulative END) AS day_7,
       MAX(CASE WHEN day = 14 THEN revenue_cumulative END) AS day_14,
       MAX(CASE WHEN day = 30 THEN revenue_cumulative END) AS day_30,
       MAX(CASE WHEN day = 60 THEN revenue_cumulative END) AS day_60,
       MAX(CASE WHEN day = 90 THEN revenue_cumulative END) AS day_90,
       MAX(CASE WHEN day = 120 THEN revenue_cumulative END) AS day_120,
       MAX(CASE WHEN day = 150 THEN revenue_cumulative END) AS day_150,
       MAX(CASE WHEN day = 180 THEN revenue_cumulative END) AS day_180,
       MAX(CASE WHEN day = 270 THEN revenue_cumulative END) AS day_270
FROM dense_cumulative_curve
GROUP BY install_date, install_week, app_name, platform, tier, installs
