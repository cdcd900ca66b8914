SELECT listing_id,
       any_value(COLUMNS(['host_id', 'property_type', 'room_type', 'city', 'accommodates',
                          'price_per_night', 'is_superhost', 'booking_id', 'booking_date',
                          'cleaning_fee', 'total_amount'])
                 ORDER BY booking_created_at NULLS LAST, booking_id)
FROM gold_obt
WHERE listing_id IS NOT NULL
GROUP BY listing_id
