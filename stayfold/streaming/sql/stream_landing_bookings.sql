SELECT file_name, f[1] AS booking_id, f[2]::BIGINT AS listing_id, f[3]::DATE AS booking_date,
       f[4]::INT AS nights_booked, f[5]::DECIMAL(12,2) AS booking_amount,
       f[6]::DECIMAL(12,2) AS cleaning_fee, f[7]::DECIMAL(12,2) AS service_fee,
       f[8] AS booking_status, created_at, f[10]::TIMESTAMP AS cancelled_at
FROM delivered_fields
WHERE entity = 'bookings' AND outcome = 'loaded'
