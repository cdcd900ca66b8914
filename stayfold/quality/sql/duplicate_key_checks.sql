WITH ids AS (
    SELECT 'bronze_bookings' AS table_name, 'booking_id' AS column_name, booking_id AS key_value
    FROM raw_bookings
    UNION ALL SELECT 'bronze_listings', 'listing_id', listing_id::VARCHAR FROM raw_listings
    UNION ALL SELECT 'bronze_hosts', 'host_id', host_id::VARCHAR FROM raw_hosts
    UNION ALL SELECT 'silver_bookings', 'booking_id', booking_id FROM silver_bookings
    UNION ALL SELECT 'silver_listings', 'listing_id', listing_id::VARCHAR FROM silver_listings
    UNION ALL SELECT 'silver_hosts', 'host_id', host_id::VARCHAR FROM silver_hosts
    UNION ALL SELECT unnest(['gold_obt', 'gold_facts']), 'booking_id', booking_id FROM gold_obt
)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM ids
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
