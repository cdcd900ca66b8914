SELECT threshold_pct, flagged, precision_score, recall, false_alarm_rate, revenue_protected,
       salvaged_revenue
FROM flag_outcomes
WHERE threshold_pct IS NOT NULL
