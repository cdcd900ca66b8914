SELECT model_key, model_name, model_version
FROM model_versions
QUALIFY row_number() OVER (
    PARTITION BY model_name
    ORDER BY model_alias IS NOT DISTINCT FROM 'champion' DESC, model_version DESC) = 1
