SELECT 'total_amount_positive' AS check_name, booking_id AS record_identifier, total_amount
FROM silver_bookings WHERE total_amount <= 0
UNION ALL BY NAME
SELECT 'price_and_capacity' AS check_name, listing_id::VARCHAR AS record_identifier,
       price_per_night, accommodates
FROM silver_listings WHERE least(price_per_night, accommodates) <= 0
UNION ALL BY NAME
SELECT 'response_rate_range' AS check_name, host_id::VARCHAR AS record_identifier, response_rate
FROM silver_hosts WHERE response_rate NOT BETWEEN 0 AND 100
