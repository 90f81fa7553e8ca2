-- Recent days' revenue completed by the growth that older dates have shown from lag to lag.
WITH reads AS (SELECT UNNEST([DATE '2022-08-01', DATE '2022-11-03']) AS read_day),
known AS (
    SELECT read_day, u.date, i.app_name, COALESCE(u.revenue, 0) AS revenue,
           GREATEST(CAST(u.loaded_at AS DATE) - u.date, 0) AS lag, read_day - u.date - 1 AS seen
    FROM reads JOIN user_revenue u ON CAST(u.loaded_at AS DATE) < read_day
    LEFT JOIN installs i USING (install_pk)
), k AS (SELECT read_day, UNNEST(range(91)) AS k FROM reads),
growth AS (
    SELECT k.read_day, k.k,
           COALESCE(SUM(revenue) FILTER (lag <= k.k + 1) / NULLIF(SUM(revenue) FILTER (lag <= k.k), 0), 1) AS g
    FROM k LEFT JOIN known n ON n.read_day = k.read_day AND n.seen >= k.k + 1
    GROUP BY ALL
), landed AS (
    SELECT read_day, date, app_name, seen, SUM(revenue) AS landed FROM known WHERE seen BETWEEN 0 AND 90 GROUP BY ALL
), factor AS (
    SELECT read_day, seen, PRODUCT(g) AS factor
    FROM growth JOIN (SELECT DISTINCT read_day, seen FROM landed) USING (read_day) WHERE k >= seen GROUP BY ALL
)
SELECT l.read_day, l.date, l.app_name, l.landed, l.landed * factor AS expected,
       CASE WHEN l.read_day < DATE '2022-11-03' THEN a.landed END AS actual
FROM landed l JOIN factor USING (read_day, seen)
LEFT JOIN (SELECT date, app_name, SUM(revenue) AS landed FROM known WHERE read_day = DATE '2022-11-03' GROUP BY ALL) a
  ON a.date = l.date AND a.app_name IS NOT DISTINCT FROM l.app_name
