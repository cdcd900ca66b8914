WITH numbers AS (
    SELECT booking_id, split_name = 'train' AS trains, unnest(range(6)) AS place,
           unnest([total_amount, cleaning_fee, service_fee, accommodates, bedrooms, bathrooms]) AS v
    FROM booking_features
), imputed AS (
    SELECT *, coalesce(v, median(v) FILTER (trains) OVER (PARTITION BY place)) AS x FROM numbers
), moments AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM imputed WHERE trains AND x IS NOT NULL GROUP BY place
), scaled AS (
    SELECT booking_id, list((x - mean) / deviation ORDER BY place) AS z
    FROM imputed LEFT JOIN moments USING (place)
    GROUP BY booking_id
), labelled AS (
    SELECT booking_id, split_name,
           ['property_type=' || coalesce(property_type, 'missing'),
            'room_type=' || coalesce(room_type, 'missing'),
            'city=' || coalesce(city, 'missing'),
            'price_per_night_tag=' || coalesce(price_per_night_tag, 'missing')] AS labels
    FROM booking_features
), vocabulary AS (
    SELECT list(DISTINCT label) AS seen
    FROM (SELECT unnest(labels) AS label FROM labelled WHERE split_name = 'train')
)
SELECT booking_id, split_name, z[1] AS total_amount_scaled, z[2] AS cleaning_fee_scaled,
       z[3] AS service_fee_scaled, z[4] AS accommodates_scaled, z[5] AS bedrooms_scaled,
       z[6] AS bathrooms_scaled, [l FOR l IN labels IF list_contains(seen, l)] AS active_categories
FROM labelled JOIN scaled USING (booking_id) CROSS JOIN vocabulary
