WITH complete AS (
    SELECT DISTINCT request_id, actual_price
    FROM price_requests
    WHERE COLUMNS(* EXCLUDE (booking_date, booking_created_at, actual_price)) IS NOT NULL
)
SELECT request_id, round(greatest(25, score), 2)::DECIMAL(12,2) AS fair_price,
       round(0.85 * fair_price, 2)::DECIMAL(12,2) AS min_guardrail,
       round(1.25 * fair_price, 2)::DECIMAL(12,2) AS max_guardrail,
       actual_price, (fair_price - actual_price)::DECIMAL(24,2) AS price_gap,
       CASE WHEN actual_price IS NULL THEN NULL
            WHEN actual_price < 0.9 * fair_price THEN 'UNDERPRICED'
            WHEN actual_price > 1.1 * fair_price THEN 'OVERPRICED'
            ELSE 'WITHIN_GUARDRAILS' END AS pricing_status,
       if(pricing_status = 'UNDERPRICED', 15 * price_gap, NULL)::DECIMAL(24,2)
           AS monthly_opportunity
FROM complete
JOIN model_scores ON kind = 'price request' AND id = request_id::VARCHAR
WHERE is_champion AND model_name = 'price_regressor'
