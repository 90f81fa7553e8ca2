-- Young multipliers: level times the mature seasonal index.
SELECT s.install_week, 'tile_trio' AS app_name, s.platform, s.tier, s.day, l.level * s.seasonal_index AS growth
FROM seasonal_index s
LEFT JOIN young_level l ON l.platform = s.platform AND l.day = s.day
