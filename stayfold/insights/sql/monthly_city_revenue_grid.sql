WITH taken AS (
    SELECT strftime(booking_date, '%Y-%m') AS booking_month, city, total_amount
    FROM gold_obt
    WHERE city IS NOT NULL AND booking_date IS NOT NULL
)
SELECT booking_month, city, coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT DISTINCT booking_month FROM taken)
CROSS JOIN (SELECT DISTINCT city FROM taken)
LEFT JOIN taken USING (booking_month, city)
GROUP BY ALL
