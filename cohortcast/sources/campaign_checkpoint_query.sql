-- Campaign cohort revenue at the requested ages.
-- Tables are bound as {attribution}, {country_tiers}, {campaign_types} and
-- {network_groups}; every value (ages, apps, platforms, organic label, run
-- date, lookback) is a named parameter, never pasted into this text.
-- The feed is summed before the campaign lookups, so these meet few rows.
WITH sums AS (
    SELECT
        af.install_date, af.app_name, af.platform, ct.tier, af.source, af.campaign, af.day,
        sum(coalesce(af.cost, 0D)) AS cost,
        sum(af.users) AS installs,
        sum(coalesce(af.rev_open, 0D) + coalesce(af.rev_ads, 0D) + coalesce(af.rev_store, 0D)
            + coalesce(af.rev_purchase, 0D) + coalesce(af.rev_coins, 0D)) AS revenue_cumulative
    FROM {attribution} AS af
    LEFT JOIN {country_tiers} AS ct
        ON ct.country_code = af.country_code
    WHERE (NOT :windowed OR af.install_date >= date_sub(:as_of, :lookback_days))
      AND array_contains(CAST(:apps AS ARRAY<STRING>), af.app_name)
      AND array_contains(CAST(:platforms AS ARRAY<STRING>), af.platform)
      AND af.source != :organic_label
      AND array_contains(CAST(:checkpoints AS ARRAY<INT>), af.day)
    GROUP BY ALL
)
SELECT
    s.install_date,
    trunc(s.install_date, 'week') AS install_week,
    s.app_name, s.platform, s.tier, s.source, s.campaign,
    ng.network_group,
    ty.campaign_type,
    s.cost, s.installs, s.day, s.revenue_cumulative
FROM sums AS s
LEFT JOIN {campaign_types} AS ty
    ON ty.campaign = s.campaign AND ty.source = s.source
LEFT JOIN {network_groups} AS ng
    ON ng.campaign = s.campaign AND ng.source = s.source
