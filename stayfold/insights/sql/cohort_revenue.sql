SELECT dimension_name, cohort, sum(total_amount) AS total_gross_revenue,
       avg(total_amount)::DOUBLE AS mean_booking_value, count(*) AS booking_volume,
       row_number() OVER (PARTITION BY dimension_name
                          ORDER BY sum(total_amount) DESC NULLS LAST, cohort)::INT AS row_no
FROM cohort_members
GROUP BY 1, 2
