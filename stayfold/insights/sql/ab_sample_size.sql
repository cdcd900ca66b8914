WITH rates AS (
    SELECT *, control_conversions / nullif(control_attempts, 0) AS p1,
           control_conversions * (100 + target_uplift_pct)
               / nullif(100 * control_attempts, 0) AS p2,
           (p1 + p2) / 2 AS m
    FROM (SELECT *, unnest([1, 2, 5, 10]) AS target_uplift_pct FROM ab_test_significance)
)
SELECT experiment, target_uplift_pct, p1 AS control_rate,
       ceil(pow((1.959964 * sqrt(2 * m * (1 - m)) + 0.841621 * sqrt(p1 * (1 - p1) + p2 * (1 - p2)))
                / (p2 - p1), 2))::BIGINT AS required_per_arm,
       control_attempts >= required_per_arm AND treatment_attempts >= required_per_arm AS has_enough
FROM rates
WHERE p1 > 0 AND p2 < 1
