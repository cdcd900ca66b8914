WITH differing AS (
    SELECT * FROM silver_bookings
    EXCEPT SELECT * EXCLUDE (first_load_no, last_load_no) FROM silver_bookings_upsert
)
SELECT f.booking_id, if(i.booking_id IS NULL, 'missing', 'stale') AS finding,
       f.booking_status AS full_status, i.booking_status AS incremental_status,
       f.total_amount AS full_total, i.total_amount AS incremental_total
FROM differing f
LEFT JOIN silver_bookings_upsert i ON i.booking_id = f.booking_id
