SELECT model_version,
       round(10000 * sum((price < 0.9 * f)::INT) / count(f)) / 10000 AS underpriced_pct,
       round(10000 * sum((price > 1.1 * f)::INT) / count(f)) / 10000 AS overpriced_pct,
       round(10000 * sum((price BETWEEN 0.9 * f AND 1.1 * f)::INT) / count(f)) / 10000
           AS within_guardrails_pct,
       round(avg(abs(price - f)), 2) AS mean_nightly_error,
       coalesce(round(avg(f - price) FILTER (price < 0.9 * f), 2), 0) AS mean_underpriced_gap,
       15 * mean_underpriced_gap AS monthly_uplift
FROM model_versions LEFT JOIN holdout_prices USING (model_version)
WHERE model_name = 'price_regressor'
GROUP BY model_version
