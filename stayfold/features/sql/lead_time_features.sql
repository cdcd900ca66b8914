SELECT request_id, lead_time_days, lead_time_missing, lead_time_invalid,
       is_last_minute, is_short_notice, is_far_advance, lead_time_log
FROM engineered_features
WHERE kind = 'cancellation request'
