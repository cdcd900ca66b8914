WITH made AS (
    SELECT *, date_trunc('month', created_at)::DATE AS market_month FROM silver_bookings
), market AS (
    SELECT market_month, listing_id, city, price_per_night,
           median(price_per_night::DOUBLE) OVER (PARTITION BY market_month, city) AS city_median,
           cume_dist() OVER (PARTITION BY market_month, city ORDER BY price_per_night)
               AS price_percentile
    FROM (SELECT DISTINCT market_month FROM made)
    JOIN listing_history ON valid_from <= market_month AND valid_to > market_month
    WHERE city IS NOT NULL AND price_per_night > 0
)
SELECT booking_id, market_month, city, price_per_night, city_median,
       price_per_night::DOUBLE / city_median AS price_to_median, price_percentile
FROM made LEFT JOIN market USING (market_month, listing_id)
