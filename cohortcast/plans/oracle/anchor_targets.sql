-- Mean mature multiplier over the anchor weeks per platform, tier and checkpoint.
SELECT platform, tier, day, AVG(growth) AS anchor_growth, COUNT(*) AS rows
FROM mature_targets
WHERE install_week >= DATE '2021-08-01' AND install_week < DATE '2021-09-01'
GROUP BY platform, tier, day
