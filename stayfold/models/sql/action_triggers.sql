WITH scored AS (
    SELECT s.*, lead_time_days, greatest(25, pred_fair_price) AS fair_price,
           unnest(['underpriced_report', 'yield_nudge', 'overpriced_warning', 'rebooking_credit'])
               AS action_name
    FROM batch_scoring s JOIN booking_features USING (booking_id)
)
SELECT booking_id, action_name, listing_id, fair_price, pred_cancel_prob
FROM scored
WHERE CASE WHEN action_name = 'rebooking_credit'
               THEN lead_time_days > 21 AND pred_cancel_prob >= 0.35
           WHEN price_per_night <= 0 THEN false
           WHEN action_name = 'underpriced_report' THEN price_per_night < 0.9 * fair_price
           WHEN action_name = 'yield_nudge' THEN fair_price - price_per_night > 20
           ELSE price_per_night > 1.25 * fair_price END
