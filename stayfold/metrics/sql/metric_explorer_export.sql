SELECT city, property_type, sum(total_amount) AS total_revenue, count(*) AS total_bookings,
       round(10000 * count(*) FILTER (booking_status = 'confirmed') / count(*)) / 100
           AS booking_confirmation_rate,
       booking_confirmation_rate AS booking_conversion_rate,
       round(10000 * count(*) FILTER (booking_status = 'cancelled') / count(*)) / 100
           AS cancellation_rate,
       round(sum(100 * total_amount)::DOUBLE / count(*)) / 100 AS average_booking_value,
       count(DISTINCT listing_id) AS active_listings_count
FROM gold_obt
GROUP BY 1, 2
