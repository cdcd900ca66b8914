SELECT 'staging.bookings' AS source_table, booking_id AS record_identifier, record_no,
       'Invalid booking values: NULL ID, non-positive nights, or negative amount/fees'
           AS failure_reason
FROM raw_bookings
WHERE booking_id IS NULL OR listing_id IS NULL OR booking_date IS NULL OR nights_booked < 1
   OR least(booking_amount, cleaning_fee, service_fee) < 0
UNION ALL
SELECT 'staging.listings', listing_id::VARCHAR, record_no,
       'Invalid listing values: NULL ID, non-positive price, or accommodates < 1'
FROM raw_listings
WHERE listing_id IS NULL OR host_id IS NULL OR least(price_per_night, accommodates) <= 0
UNION ALL
SELECT 'staging.hosts', host_id::VARCHAR, record_no,
       'Invalid host values: NULL ID, NULL name, or response rate not in 0-100 range'
FROM raw_hosts
WHERE host_id IS NULL OR host_name IS NULL OR isnan(response_rate)
   OR response_rate NOT BETWEEN 0 AND 100
