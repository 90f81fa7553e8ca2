-- Same month and day in 2021 (29 February -> 28 February), then its Monday.
WITH d AS (
    SELECT DISTINCT install_date,
           make_date(2021, month(install_date),
                     CASE WHEN month(install_date) = 2 AND day(install_date) = 29 THEN 28 ELSE day(install_date) END
           ) AS aligned_date
    FROM campaign_cohort_revenue
)
SELECT install_date, aligned_date, CAST(date_trunc('week', aligned_date) AS DATE) AS aligned_week FROM d
