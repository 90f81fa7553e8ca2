-- Mean over mature apps of growth relative to the anchor mean.
SELECT m.install_week, m.platform, m.tier, m.day,
       AVG(m.growth / NULLIF(a.anchor_growth, 0)) AS seasonal_index
FROM mature_targets m
LEFT JOIN anchor_targets a ON a.platform = m.platform AND a.tier = m.tier AND a.day = m.day
GROUP BY m.install_week, m.platform, m.tier, m.day
