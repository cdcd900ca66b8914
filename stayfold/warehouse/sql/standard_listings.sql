-- Every staged listing version in the form that silver gives it.
SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms,
       CASE WHEN isfinite(bathrooms) THEN bathrooms END AS bathrooms,
       price_per_night,
       CASE WHEN price_per_night < 99.5 THEN 'LOW'
            WHEN price_per_night < 199.5 THEN 'MEDIUM'
            ELSE 'HIGH' END AS price_per_night_tag,
       created_at, load_no, record_no
FROM raw_listings
WHERE listing_id IS NOT NULL
