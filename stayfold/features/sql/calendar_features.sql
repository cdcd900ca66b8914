SELECT request_id, arrival_date_missing, arrival_month, arrival_dow, arrival_quarter,
       is_weekend_arrival, arrival_month_sin, arrival_month_cos, arrival_dow_sin, arrival_dow_cos
FROM engineered_features
WHERE kind = 'cancellation request'
