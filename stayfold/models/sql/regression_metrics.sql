SELECT model_version, count(f) AS bookings, round(sqrt(avg(pow(price - f, 2))), 4) AS rmse,
       round(avg(abs(price - f)), 4) AS mae,
       if(count(DISTINCT price) = 1, 0, round(1 - avg(pow(price - f, 2)) / var_pop(price), 4))
           AS r2_score,
       round(avg(abs(price - f) / price), 4) AS mape
FROM model_versions LEFT JOIN holdout_prices USING (model_version)
WHERE model_name = 'price_regressor'
GROUP BY model_version
