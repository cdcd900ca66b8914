SELECT host_program, coalesce(sum(total_amount), 0) AS total_revenue,
       count(booking_id) AS total_bookings,
       round(10000 * count(*) FILTER (booking_status = 'confirmed') / greatest(total_bookings, 1))
           / 100 AS booking_confirmation_rate,
       round(coalesce(sum(100 * total_amount), 0)::DOUBLE / greatest(total_bookings, 1)) / 100
           AS average_booking_value,
       count(DISTINCT listing_id) AS active_listings_count
FROM (VALUES ('All Hosts', NULL), ('Superhosts Only', true), ('Standard Hosts', false))
    AS programs (host_program, wanted)
LEFT JOIN gold_obt
    ON (wanted IS NULL OR wanted = is_superhost)
   AND city IN ('Averlune', 'Brackwater Quay', 'Corvessa', 'Dunmarrow')
   AND price_per_night_tag IN ('LOW', 'MEDIUM', 'HIGH')
GROUP BY host_program
