WITH cells AS (
    SELECT 'silver_bookings' AS table_name, 'booking_status' AS column_name,
           booking_status AS bad_value
    FROM silver_bookings
    UNION ALL
    SELECT 'silver_listings', unnest(['property_type', 'room_type', 'price_per_night_tag']),
           unnest([property_type, room_type, price_per_night_tag])
    FROM silver_listings
    UNION ALL SELECT 'silver_hosts', 'response_rate_band', response_rate_band FROM silver_hosts
    UNION ALL
    SELECT 'gold_obt', unnest(['booking_status', 'price_per_night_tag', 'response_rate_band']),
           unnest([booking_status, price_per_night_tag, response_rate_band])
    FROM gold_obt
)
SELECT table_name, column_name, bad_value, count(*) AS occurrences
FROM cells
WHERE NOT list_contains(CASE column_name
    WHEN 'booking_status' THEN ['confirmed', 'cancelled']
    WHEN 'property_type' THEN ['Apartment', 'Condo', 'House']
    WHEN 'room_type' THEN ['Entire home', 'Private room']
    WHEN 'price_per_night_tag' THEN ['LOW', 'MEDIUM', 'HIGH']
    ELSE ['VERY GOOD', 'GOOD', 'AVERAGE', 'POOR'] END, bad_value)
GROUP BY ALL
