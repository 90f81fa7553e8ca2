-- The merged table equals the whole-table cohort revenue.
SELECT * FROM streaming_cohort_revenue
