SELECT model_version, bookings, flagged, booking_volume, revenue_at_risk, revenue_protected,
       capture_rate, salvaged_revenue, false_alarm_rate, mean_flagged_lead_days
FROM flag_outcomes
WHERE model_version IS NOT NULL
