SELECT booking_id, listing_id, price_per_night, round(c.p, 4) AS pred_cancel_prob,
       (c.p >= 0.35)::INT AS pred_is_cancelled, round(r.score, 2)::DECIMAL(12,2) AS pred_fair_price,
       round((1000000 * (price_per_night - pred_fair_price)::DECIMAL(24,2))::DOUBLE
             / nullif(100 * pred_fair_price, 0)::DOUBLE) / 100 AS price_variance_pct
FROM booking_features
JOIN model_scores c ON c.id = booking_id AND c.model_name = 'cancellation_classifier'
JOIN model_scores r ON r.id = booking_id AND r.model_name = 'price_regressor'
WHERE c.kind = 'booking' AND r.kind = 'booking' AND c.is_champion AND r.is_champion
