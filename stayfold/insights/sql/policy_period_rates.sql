-- For each policy, the confirmation rates of its city and its donors in all thirteen periods.
WITH rates AS (
    SELECT policy_id, b.city, b.city = p.city AS is_treated,
           floor((booking_created_at::DATE - start_date) / 28) AS period,
           avg(if(booking_status = 'confirmed', 1, 0)) AS rate
    FROM market_policies p
    JOIN gold_obt b ON b.city = p.city
        OR b.city NOT IN (SELECT city FROM market_policies WHERE city IS NOT NULL)
    WHERE period BETWEEN -10 AND 2
    GROUP BY ALL
)
SELECT policy_id, city, is_treated, list(rate ORDER BY period) AS rates
FROM rates
GROUP BY ALL
HAVING count(*) = 13
