"""The outlook queries in DuckDB SQL."""

_CELLS = """(SELECT DISTINCT * FROM outlook_grid
    WHERE product IN ('610', '814') AND obs_date IS NOT NULL AND isfinite(t_anom))"""

MEAN_INDEX = f"""
SELECT product, obs_date AS date, avg(t_anom) AS index_value, count(*) AS cells
FROM {_CELLS} GROUP BY ALL"""

WEIGHTED_INDEX = f"""
SELECT product, obs_date AS date, sum(t_anom * pop) / sum(pop) AS index_value,
       sum(pop) AS covered_pop
FROM {_CELLS} JOIN population_grid USING (lat, lon) WHERE isfinite(pop) AND pop > 0 GROUP BY ALL"""
