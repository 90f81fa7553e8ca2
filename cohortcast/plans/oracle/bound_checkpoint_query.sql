-- The stored campaign query at its default bindings returns the campaign cohort revenue.
SELECT * FROM campaign_cohort_revenue
