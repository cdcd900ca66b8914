WITH figures AS (
    SELECT 'price_regressor' AS model_name, model_version,
           unnest(['r2_score', 'mape', 'within_guardrails_pct']) AS metric,
           unnest([r2_score, mape, within_guardrails_pct]) AS metric_value,
           unnest([0.85, 0.20, 0.50])::DOUBLE AS threshold
    FROM regression_metrics JOIN pricing_business_impact USING (model_version)
    UNION ALL
    SELECT 'cancellation_classifier', model_version, unnest(['accuracy', 'pr_auc', 'recall']),
           unnest([accuracy, pr_auc, recall]), unnest([0.60, 0.25, 0.10])
    FROM classification_metrics
), judged AS (
    SELECT *, coalesce(if(metric = 'mape', metric_value <= threshold, metric_value >= threshold),
                       false) AS passed
    FROM figures
)
SELECT j.*, j.model_version = c.model_version AS is_champion,
       bool_and(passed) OVER (PARTITION BY j.model_name, j.model_version) AS model_passed
FROM judged j JOIN champions c ON c.model_name = j.model_name
