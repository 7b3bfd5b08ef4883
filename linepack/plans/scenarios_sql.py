"""The scenario request audit query in DuckDB SQL."""

from linepack.plans.common_sql import json_object, parse_number
from linepack.plans.flow_features import STANDARD_FEATURES

REQUEST_STATUS = f"""
WITH parsed AS (
    SELECT *, list_distinct(json_keys(document)) AS names,
           len([text FOR text IN json_extract_string(document, '$.*')
                IF {parse_number("text")} IS NULL]) = 0 AS is_valid
    FROM (SELECT *, {json_object("shocks")} AS document FROM scenario_requests)),
spans AS (
    SELECT terminal_id, max(obs_date) - min(obs_date) AS span FROM terminal_flows GROUP BY ALL)
SELECT request_id,
       CASE WHEN is_valid IS NOT TRUE THEN 'bad_shocks'
            WHEN horizon NOT IN (7, 30) OR last_rows <= 0 OR shock_mode NOT IN ('add', 'scale')
            THEN 'bad_options'
            WHEN span >= 30 THEN 'ok' ELSE 'no_model' END AS status,
       if(is_valid, len(list_intersect(names, {list(STANDARD_FEATURES)})), NULL)::INT
       AS known_shocks,
       (len(names) - known_shocks)::INT AS unknown_shocks
FROM parsed LEFT JOIN spans USING (terminal_id)"""
