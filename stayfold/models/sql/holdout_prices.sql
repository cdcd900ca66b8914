-- Each priced test booking with the fair price that each regressor gives it.
SELECT model_version, is_champion, score AS f, price_per_night::DOUBLE AS price, b.*
FROM booking_features b
JOIN model_scores ON kind = 'booking' AND id = booking_id
WHERE split_name = 'test' AND price_per_night > 0 AND model_name = 'price_regressor'
