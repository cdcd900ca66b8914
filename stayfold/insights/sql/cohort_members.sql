-- Each booking once for every dimension in which it has a value.
SELECT * FROM (
    SELECT booking_status, total_amount,
           unnest(['city', 'property_type', 'room_type', 'price_per_night_tag', 'is_superhost'])
               AS dimension_name,
           unnest([city, property_type, room_type, price_per_night_tag,
                   upper(is_superhost::VARCHAR)]) AS cohort
    FROM gold_obt
)
WHERE cohort IS NOT NULL
