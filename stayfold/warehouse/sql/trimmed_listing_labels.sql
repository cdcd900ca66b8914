WITH cells AS (
    SELECT unnest(['property_type', 'room_type', 'city', 'country']) AS column_name,
           unnest([property_type, room_type, city, country]) AS spelling
    FROM silver_listings
)
SELECT column_name, trim(spelling, ' ') AS label, count(*) AS listings,
       count(*) FILTER (spelling <> trim(spelling, ' ')) AS padded_listings,
       count(DISTINCT spelling) AS spellings
FROM cells
GROUP BY ALL
