-- Each checkpoint-age feed row twice, once per upload date.
SELECT install_date, app_name, platform, source, campaign, day, users, cost,
       UNNEST([DATE '2022-11-01', DATE '2022-11-02']) AS upload_date
FROM attribution
WHERE day IN (1, 3, 7, 14, 30, 60, 90, 120, 150, 180)
