SELECT request_id, total_amount_invalid, accommodates_invalid, cleaning_fee_ratio,
       service_fee_ratio, bedroom_to_accommodates_ratio, cleaning_fee_per_bedroom,
       cleaning_fee_per_accommodate, price_per_accommodate
FROM engineered_features
WHERE kind = 'cancellation request'
