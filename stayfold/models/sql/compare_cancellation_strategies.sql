SELECT strategy, flagged, accuracy, precision_score, recall, revenue_at_risk, revenue_protected,
       capture_rate, salvaged_revenue
FROM flag_outcomes
WHERE strategy IS NOT NULL
