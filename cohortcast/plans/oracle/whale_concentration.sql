-- Share of each app's payer revenue earned by its top one percent of paying installs.
WITH t AS (
    SELECT i.app_name, r.install_pk, SUM(r.revenue) AS total
    FROM user_revenue r JOIN installs i ON i.install_pk = r.install_pk
    GROUP BY i.app_name, r.install_pk
    HAVING SUM(r.revenue) > 0
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY app_name ORDER BY total DESC) AS rn,
           COUNT(*) OVER (PARTITION BY app_name) AS payers
    FROM t
)
SELECT app_name, MAX(payers) AS payers, CAST(ceil(0.01 * MAX(payers)) AS BIGINT) AS top_n,
       SUM(CASE WHEN rn <= ceil(0.01 * payers) THEN total END) / SUM(total) AS top_share,
       MAX(total) / SUM(total) AS max_share
FROM ranked
GROUP BY app_name
