WITH fitted AS (
    SELECT median(price) AS middle, avg(price) FILTER (accommodates IS NOT NULL) AS mean_price,
           avg(accommodates) AS mean_guests,
           covar_pop(price, accommodates) / nullif(var_pop(accommodates), 0) AS slope
    FROM (SELECT *, price_per_night::DOUBLE AS price FROM booking_features)
    WHERE split_name = 'train' AND price > 0
), guesses AS (
    SELECT strategy, price, price - CASE strategy
        WHEN 'flat_mean' THEN avg(price) OVER ()
        WHEN 'train_median' THEN middle
        WHEN 'linear' THEN mean_price + coalesce(slope * (accommodates - mean_guests), 0)
        ELSE f END AS miss
    FROM (SELECT unnest(['flat_mean', 'train_median', 'linear', 'champion']) AS strategy)
    CROSS JOIN fitted
    LEFT JOIN holdout_prices ON is_champion
)
SELECT strategy, round(sqrt(avg(miss * miss)), 4) AS rmse, round(avg(abs(miss)), 4) AS mae,
       round(if(count(DISTINCT price) = 1, 0 * avg(miss), 1 - avg(miss * miss) / var_pop(price)), 4)
           AS r2_score,
       round(avg(abs(miss) / price), 4) AS mape,
       round(avg(abs(miss)) / avg(price), 4) AS mae_to_mean
FROM guesses
GROUP BY strategy
