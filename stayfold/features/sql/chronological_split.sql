SELECT booking_id, booking_date,
       if(5 * row_number() OVER (ORDER BY booking_date NULLS LAST, booking_id)
          <= 4 * count(*) OVER (), 'train', 'test') AS split_name
FROM silver_bookings
