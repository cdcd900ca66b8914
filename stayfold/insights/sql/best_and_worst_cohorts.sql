WITH ranked AS (
    SELECT 'confirmation_rate' AS metric, dimension_name, cohort, confirmation_rate AS v, row_no
    FROM cohort_confirmation_rates
    UNION ALL
    SELECT 'total_gross_revenue', dimension_name, cohort, total_gross_revenue::DOUBLE, row_no
    FROM cohort_revenue
)
SELECT metric, dimension_name,
       first(cohort ORDER BY row_no) AS best_cohort, first(v ORDER BY row_no) AS best_value,
       last(cohort ORDER BY row_no) AS worst_cohort, last(v ORDER BY row_no) AS worst_value,
       count(*) AS cohorts
FROM ranked
GROUP BY ALL
