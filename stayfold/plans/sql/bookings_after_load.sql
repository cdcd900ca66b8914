-- Silver bookings as they stand after each delivery.
SELECT run_no, booking_id, listing_id, booking_date, cleaning_fee, service_fee,
       CAST(nights_booked * booking_amount::DECIMAL(24,2) + cleaning_fee + service_fee
            AS DECIMAL(24,2)) AS total_amount,
       booking_status, created_at, cancelled_at,
       min(load_no) OVER (PARTITION BY run_no, booking_id) AS first_load_no,
       load_no AS last_load_no
FROM deliveries
JOIN raw_bookings ON load_no <= run_no
WHERE booking_id IS NOT NULL
  AND record_no IN (SELECT record_no FROM bronze_append WHERE entity = 'bookings')
QUALIFY row_number() OVER (PARTITION BY run_no, booking_id
                           ORDER BY load_no DESC, created_at DESC NULLS LAST, record_no DESC) = 1
