-- Each test booking with the probability that each classifier gives it.
SELECT model_version, is_champion, p, is_cancelled = 1 AS cancelled,
       coalesce(total_amount, 0) AS amount,
       floor((epoch_us(booking_date::TIMESTAMP) - epoch_us(booking_created_at)) / 86400e6) AS lead
FROM booking_features
JOIN model_scores ON kind = 'booking' AND id = booking_id
WHERE split_name = 'test' AND model_name = 'cancellation_classifier'
