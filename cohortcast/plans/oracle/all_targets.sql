-- Mature and young multipliers together.
SELECT install_week, app_name, platform, tier, day, growth FROM mature_targets
UNION ALL
SELECT install_week, app_name, platform, tier, day, growth FROM young_app_targets
