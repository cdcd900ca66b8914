WITH scored AS (
    SELECT s.*, city, total_amount
    FROM batch_scoring s JOIN booking_features USING (booking_id)
    WHERE city IS NOT NULL
), gaps AS (
    SELECT city, listing_id, avg(pred_fair_price - price_per_night)::DOUBLE AS gap
    FROM scored
    WHERE price_per_night > 0 AND price_per_night < 0.9 * pred_fair_price
    GROUP BY ALL
)
SELECT city, count(DISTINCT listing_id) AS listings,
       100 * count(DISTINCT listing_id) / sum(count(DISTINCT listing_id)) OVER ()
           AS supply_share_pct,
       avg(pred_fair_price)::DOUBLE AS mean_fair_price,
       (SELECT count(*) FROM gaps g WHERE g.city = s.city) AS underpriced_listings,
       (SELECT coalesce(15 * avg(gap), 0) FROM gaps g WHERE g.city = s.city) AS monthly_yield_gap,
       coalesce(sum(total_amount) FILTER (pred_is_cancelled = 1), 0) AS value_at_risk
FROM scored s
GROUP BY city
