-- Quarantined revenue rows with the first failing reason.
WITH t AS (
    SELECT r.install_pk, r.date, r.revenue, r.loaded_at,
           CASE WHEN r.revenue IS NULL THEN 'null_revenue'
                WHEN i.install_pk IS NULL THEN 'unknown_install'
                WHEN r.date < i.install_date THEN 'before_install'
                WHEN r.date >= DATE '2022-11-01' THEN 'future_date' END AS reason
    FROM user_revenue r
    LEFT JOIN installs i ON i.install_pk = r.install_pk
)
SELECT * FROM t WHERE reason IS NOT NULL
