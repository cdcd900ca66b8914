SELECT booking_id, listing_id, booking_date, cleaning_fee, service_fee,
       CAST(nights_booked * booking_amount::DECIMAL(24,2) + cleaning_fee + service_fee
            AS DECIMAL(24,2)) AS total_amount,
       booking_status, created_at, cancelled_at
FROM raw_bookings
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id
                           ORDER BY created_at DESC NULLS LAST, record_no DESC) = 1
