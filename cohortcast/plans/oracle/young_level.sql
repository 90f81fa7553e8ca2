-- Mean completed young multiplier per platform and checkpoint.
SELECT platform, day, AVG(growth) AS level, COUNT(growth) AS weeks
FROM young_growth_multipliers
WHERE install_week >= DATE '2022-08-01' AND install_week < DATE '2022-09-01'
GROUP BY platform, day
