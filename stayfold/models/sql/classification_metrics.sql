WITH ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
           avg(cancelled::INT) OVER (PARTITION BY model_version ORDER BY p DESC) AS precision_here
    FROM holdout_risks
    WINDOW upwards AS (PARTITION BY model_version ORDER BY p)
), counted AS (
    SELECT model_version,
           count(*) FILTER (NOT cancelled AND p < 0.35) AS tn,
           count(*) FILTER (NOT cancelled AND p >= 0.35) AS fp,
           count(*) FILTER (cancelled AND p < 0.35) AS fn,
           count(*) FILTER (cancelled AND p >= 0.35) AS tp,
           sum(mid_rank) FILTER (cancelled) - (tp + fn) * (tp + fn + 1) / 2 AS wins,
           (tp + fn) * (tn + fp) AS pairs,
           avg(precision_here) FILTER (cancelled) AS mean_precision,
           avg(pow(p - cancelled::INT, 2)) AS brier
    FROM model_versions LEFT JOIN ranked USING (model_version)
    WHERE model_name = 'cancellation_classifier'
    GROUP BY model_version
)
SELECT model_version, tn AS true_negative, fp AS false_positive, fn AS false_negative,
       tp AS true_positive,
       round(10000 * (tp + tn) / greatest(tp + tn + fp + fn, 1)) / 10000 AS accuracy,
       round(10000 * tp / greatest(tp + fp, 1)) / 10000 AS precision_score,
       round(10000 * tp / greatest(tp + fn, 1)) / 10000 AS recall,
       round(20000 * tp / greatest(2 * tp + fp + fn, 1)) / 10000 AS f1_score,
       if(pairs = 0, 0.5, round(10000 * wins / pairs) / 10000) AS roc_auc,
       if(pairs = 0, 0, round(mean_precision, 4)) AS pr_auc, round(brier, 4) AS brier_score
FROM counted
