"""DuckDB SQL reference queries for backtest folds."""

from linepack.plans.flow_features_sql import FLOW_FEATURES

FOLDS = """
SELECT terminal_id, (start - 365) // 7 + 1 AS fold_no,
       first_day AS train_start, first_day + start - 1 AS train_end, start::BIGINT AS train_rows,
       first_day + start AS test_start, first_day + least(start + 7, days)::INT - 1 AS test_end,
       least(7, days - start) AS test_rows
FROM (SELECT *, unnest(range(365, days - 1, 7))::INT AS start
      FROM (SELECT terminal_id, min(obs_date) AS first_day,
                   max(obs_date) - min(obs_date) + 1 - 30 AS days
            FROM terminal_flows GROUP BY ALL))"""

FOLD_MEDIANS = f"""
WITH numbers AS (
    SELECT terminal_id, date, COLUMNS(* EXCLUDE (terminal_id, date, target_t7, target_t30))::DOUBLE
    FROM ({FLOW_FEATURES})),
cells AS (
    FROM numbers
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (terminal_id, date)))))
SELECT terminal_id, fold_no, feature, count(value) AS value_count, median(value) AS fill_value
FROM cells JOIN ({FOLDS}) USING (terminal_id) WHERE date <= train_end GROUP BY ALL"""
