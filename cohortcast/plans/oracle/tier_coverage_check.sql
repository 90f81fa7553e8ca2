-- Country codes (NULL counts as one) in installs or the feed without a tier.
WITH codes AS (
    SELECT country_code FROM installs UNION SELECT country_code FROM attribution
)
SELECT c.country_code,
       (SELECT COUNT(*) FROM installs i WHERE i.country_code IS NOT DISTINCT FROM c.country_code) AS install_rows,
       (SELECT COALESCE(SUM(a.users), 0) FROM attribution a
         WHERE a.country_code IS NOT DISTINCT FROM c.country_code AND a.day = 0) AS feed_users
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM country_tiers t WHERE t.country_code = c.country_code)
