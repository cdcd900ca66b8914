WITH arms AS (
    SELECT experiment,
           count(*) FILTER (variant_name = 'control') AS n1,
           count(*) FILTER (variant_name = 'control' AND converted) AS c1,
           count(*) FILTER (variant_name = 'treatment') AS n2,
           count(*) FILTER (variant_name = 'treatment' AND converted) AS c2
    FROM (SELECT DISTINCT * FROM experiment_attempts)
    WHERE experiment IS NOT NULL AND variant_name IN ('control', 'treatment')
    GROUP BY experiment
), tested AS (
    SELECT *, c1 / nullif(n1, 0) AS p1, c2 / nullif(n2, 0) AS p2, (c1 + c2) / (n1 + n2) AS p,
           if(p IN (0, 1), 0 * (p2 - p1),
              (p2 - p1) / sqrt(p * (1 - p) * (1 / nullif(n1, 0) + 1 / nullif(n2, 0)))) AS z
    FROM arms
), tails AS (
    -- The normal density, summed over midpoints from |z| outwards.
    SELECT *, 2 * list_sum([exp(-pow(abs(z) + (i + 0.5) / 2000, 2) / 2) FOR i IN range(20000)])
              / 2000 / sqrt(2 * pi()) AS tail
    FROM tested
)
SELECT experiment, n1 AS control_attempts, c1 AS control_conversions, n2 AS treatment_attempts,
       c2 AS treatment_conversions, if(p1 = 0, 0 * p2, 100 * (p2 - p1) / p1) AS uplift_pct,
       z AS z_score, round(tail, 4) AS p_value, coalesce(tail < 0.05, false) AS significant
FROM tails
