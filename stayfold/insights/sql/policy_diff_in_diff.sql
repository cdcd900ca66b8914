WITH arms AS (
    SELECT *, city NOT IN (SELECT city FROM market_policies WHERE city IS NOT NULL) AS control,
           if(booking_status = 'confirmed', 100, 0) AS points, booking_created_at::DATE AS made_on
    FROM gold_obt
    WHERE city IS NOT NULL
)
SELECT policy_id,
       count(*) FILTER (NOT control) AS treated_bookings,
       count(*) FILTER (control) AS control_bookings,
       avg(points) FILTER (NOT control AND made_on < start_date) AS treated_pre,
       avg(points) FILTER (NOT control AND made_on >= start_date) AS treated_post,
       avg(points) FILTER (control AND made_on < start_date) AS control_pre,
       avg(points) FILTER (control AND made_on >= start_date) AS control_post,
       (treated_post - treated_pre) - (control_post - control_pre) AS effect_pts
FROM market_policies p
LEFT JOIN arms a ON (a.control OR a.city = p.city) AND made_on - start_date BETWEEN -90 AND 89
WHERE p.city IS NOT NULL AND start_date IS NOT NULL
GROUP BY policy_id
