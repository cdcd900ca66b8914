SELECT CASE WHEN pred_cancel_prob >= 0.6 THEN 'HIGH'
            WHEN pred_cancel_prob >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       count(*) AS bookings, 100 * count(*) / (SELECT count(*) FROM batch_scoring) AS share_pct,
       sum(coalesce(total_amount, 0)) AS booking_value,
       avg(pred_fair_price)::DOUBLE AS mean_fair_price
FROM batch_scoring JOIN booking_features USING (booking_id)
GROUP BY 1
