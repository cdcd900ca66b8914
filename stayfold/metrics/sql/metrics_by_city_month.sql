SELECT city, date_trunc('month', booking_date)::DATE AS booking_month,
       sum(total_amount) AS total_revenue, count(*) AS total_bookings,
       count(*) FILTER (booking_status = 'confirmed') AS confirmed_bookings,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
       count(DISTINCT listing_id) AS active_listings_count,
       round(10000 * confirmed_bookings / total_bookings) / 100 AS booking_confirmation_rate,
       booking_confirmation_rate AS booking_conversion_rate,
       round(10000 * cancelled_bookings / total_bookings) / 100 AS cancellation_rate,
       round(sum(100 * total_amount)::DOUBLE / count(*)) / 100 AS average_booking_value,
       round(sum(100 * total_amount)::DOUBLE / nullif(count(DISTINCT listing_id), 0)) / 100
           AS revenue_per_active_listing
FROM gold_obt
GROUP BY 1, 2
