-- Labels equal to another label of the same column after trimming white space and lower-casing.
WITH v AS (
    SELECT 'installs' AS table_name, 'app_name' AS column_name, app_name AS value, COUNT(*) AS rows FROM installs WHERE app_name IS NOT NULL GROUP BY app_name
    UNION ALL SELECT 'installs', 'platform', platform, COUNT(*) FROM installs WHERE platform IS NOT NULL GROUP BY platform
    UNION ALL SELECT 'installs', 'source', source, COUNT(*) FROM installs WHERE source IS NOT NULL GROUP BY source
    UNION ALL SELECT 'installs', 'country_code', country_code, COUNT(*) FROM installs WHERE country_code IS NOT NULL GROUP BY country_code
    UNION ALL SELECT 'attribution', 'app_name', app_name, COUNT(*) FROM attribution WHERE app_name IS NOT NULL GROUP BY app_name
    UNION ALL SELECT 'attribution', 'platform', platform, COUNT(*) FROM attribution WHERE platform IS NOT NULL GROUP BY platform
    UNION ALL SELECT 'attribution', 'source', source, COUNT(*) FROM attribution WHERE source IS NOT NULL GROUP BY source
    UNION ALL SELECT 'attribution', 'country_code', country_code, COUNT(*) FROM attribution WHERE country_code IS NOT NULL GROUP BY country_code
    UNION ALL SELECT 'attribution', 'campaign', campaign, COUNT(*) FROM attribution WHERE campaign IS NOT NULL GROUP BY campaign
), n AS (
    SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized FROM v
)
SELECT table_name, column_name, value, normalized, rows
FROM n
WHERE (table_name, column_name, normalized) IN (
    SELECT table_name, column_name, normalized FROM n GROUP BY ALL HAVING COUNT(*) >= 2
)
