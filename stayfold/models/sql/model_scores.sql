-- The score of every registered model for every booking and request, by walking each tree.
WITH RECURSIVE subjects AS (
    SELECT 'booking' AS kind, booking_id AS id, * FROM booking_features
    UNION ALL BY NAME
    SELECT request_id::VARCHAR AS id, *,
           if(kind = 'cancellation request', 0, NULL) AS trailing_30d_listing_bookings,
           trailing_30d_listing_bookings AS trailing_30d_listing_cancellations,
           trailing_30d_listing_bookings AS trailing_30d_cancellation_rate
    FROM engineered_features
    WHERE kind <> 'booking'
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM subjects)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (kind, id))))
), entries AS (
    SELECT model_key, unnest(inputs, recursive := true) FROM model_versions
), input_values AS (
    SELECT s.kind, s.id, e.model_key, e.name AS input_name,
           CASE WHEN e.category IS NOT NULL THEN if(c.cell = e.category, 1, 0)
                WHEN NOT isnan(try_cast(c.cell AS DOUBLE)) THEN try_cast(c.cell AS DOUBLE)
                ELSE e.fill END AS x
    FROM subjects s
    CROSS JOIN entries e
    LEFT JOIN cells c ON c.kind = s.kind AND c.id = s.id AND c.feature = e.feature
), forest AS (
    SELECT model_key, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
    FROM model_versions
), nodes AS (
    SELECT model_key, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
           unnest(tree, recursive := true)
    FROM forest
), walk AS (
    SELECT kind, id, model_key, tree_no, 0 AS node_no FROM subjects CROSS JOIN forest
    UNION ALL
    SELECT kind, id, model_key, tree_no, if(x <= threshold, left_child, right_child)
    FROM walk
    JOIN nodes USING (model_key, tree_no, node_no)
    JOIN input_values USING (kind, id, model_key, input_name)
)
SELECT kind, id, model_name, model_version,
       model_key IN (SELECT model_key FROM champions) AS is_champion,
       base_value + leaves AS score, 1 / (1 + exp(-score)) AS p
FROM (SELECT kind, id, model_key, sum(leaf_value) AS leaves
      FROM walk JOIN nodes USING (model_key, tree_no, node_no)
      WHERE input_name IS NULL
      GROUP BY ALL)
JOIN model_versions USING (model_key)
