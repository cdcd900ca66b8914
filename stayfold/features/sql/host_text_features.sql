SELECT request_id, is_superhost_binary, response_rate_missing, host_response_rate
FROM engineered_features
WHERE kind = 'price request'
