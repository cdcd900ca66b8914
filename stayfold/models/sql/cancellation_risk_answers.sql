WITH complete AS (
    SELECT DISTINCT request_id
    FROM cancellation_requests
    WHERE COLUMNS(* EXCLUDE (booking_id, listing_id)) IS NOT NULL
)
SELECT request_id, round(p, 4) AS cancellation_probability,
       CASE WHEN p >= 0.6 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       (p >= 0.35)::INT AS predicted_is_cancelled
FROM complete
JOIN model_scores ON kind = 'cancellation request' AND id = request_id::VARCHAR
WHERE is_champion AND model_name = 'cancellation_classifier'
