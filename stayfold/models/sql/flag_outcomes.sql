-- What each way of flagging test bookings achieves: every version, threshold and simple rule.
WITH ways AS (
    SELECT model_version FROM model_versions WHERE model_name = 'cancellation_classifier'
    UNION ALL BY NAME SELECT unnest(range(5, 100, 5))::INT AS threshold_pct
    UNION ALL BY NAME
    SELECT unnest(['never', 'lead_over_30', 'lead_45_or_more', 'champion']) AS strategy
), flags AS (
    SELECT w.*, cancelled, amount, lead,
           coalesce(CASE strategy WHEN 'never' THEN false
                                  WHEN 'lead_over_30' THEN lead > 30
                                  WHEN 'lead_45_or_more' THEN lead >= 45
                                  ELSE p >= coalesce(threshold_pct, 35) / 100 END, false) AS flag
    FROM ways w
    LEFT JOIN holdout_risks r ON coalesce(r.model_version = w.model_version, r.is_champion)
)
SELECT model_version, threshold_pct, strategy, count(cancelled) AS bookings,
       count(*) FILTER (flag) AS flagged,
       round(10000 * count(*) FILTER (flag = cancelled) / greatest(bookings, 1)) / 10000
           AS accuracy,
       round(10000 * count(*) FILTER (flag AND cancelled) / greatest(flagged, 1)) / 10000
           AS precision_score,
       round(10000 * count(*) FILTER (flag AND cancelled)
             / greatest(count(*) FILTER (cancelled), 1)) / 10000 AS recall,
       round(10000 * count(*) FILTER (flag AND NOT cancelled)
             / greatest(count(*) FILTER (NOT cancelled), 1)) / 10000 AS false_alarm_rate,
       coalesce(sum(amount), 0) AS booking_volume,
       sum(if(cancelled, amount, 0)) AS revenue_at_risk,
       sum(if(cancelled AND flag, amount, 0)) AS revenue_protected,
       round(10000 * revenue_protected::DOUBLE / greatest(1, revenue_at_risk)::DOUBLE) / 10000
           AS capture_rate,
       round(0.35 * revenue_protected, 2)::DECIMAL(38,2) AS salvaged_revenue,
       coalesce(round(avg(10 * lead) FILTER (flag)) / 10, 0) AS mean_flagged_lead_days
FROM flags
GROUP BY 1, 2, 3
