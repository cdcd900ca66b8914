SELECT city, sum(total_amount) AS total_revenue, count(*) AS bookings,
       round(1000 * count(*) FILTER (booking_status = 'confirmed') / count(*)) / 10
           AS confirmation_rate,
       round(sum(100 * total_amount)::DOUBLE / nullif(count(total_amount), 0)) / 100
           AS average_stay_value,
       count(DISTINCT listing_id) AS active_listings
FROM gold_obt
GROUP BY city
