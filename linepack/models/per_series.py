"""Per-series model training, walk-forward backtesting and scoring as Spark jobs.

Spark parallelizes across both series and folds. Each task holds the daily rows of a few series,
so its size is bounded by their date ranges. Models are stored as table rows and never collected:
linear models are scored in SQL, and tree models are cogrouped with their feature rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from linepack.functions.names import quoted, string_array
from linepack.functions.times import target_date
from linepack.models.kernels import tasks
from linepack.models.kernels.learners import Learner, Ridge
from linepack.models.store import ModelSet
from linepack.operators.columns import coerce_numeric
from linepack.operators.features import (
    feature_columns,
    label_columns,
    label_for_horizon,
)
from linepack.operators.folds import expanding_train_sets, list_folds
from linepack.operators.rows import union_by_name
from linepack.session import estimate_parallelism
from linepack.sources.sinks import materialize

# Number of tasks a series' folds are split across, and thus the maximum replication of any row.
FOLD_SETS = 16

# Target about one minute of tree training per task, within the limits on tasks per core.
TREE_ROWS_PER_TASK = 30_000
MIN_WAVES, MAX_WAVES = 3, 100


def build_training_rows(
    df: DataFrame, keys: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Assemble the ``x`` and ``labels`` vectors for rows labelled for at least one horizon.

    ``y_now`` is the first feature, the series' current value, used as the persistence baseline.
    """
    features = feature_columns(df, keys)
    labels = label_columns(df, horizons).values()
    numeric_df = coerce_numeric(df, [*features, *labels])
    numeric_df = numeric_df.where(coalesce(*map(quoted, labels)).isNotNull())
    return numeric_df.select(
        *keys,
        "date",
        col(quoted(features[0])).alias("y_now"),
        to_array_column(features).alias("x"),
        to_array_column(labels).alias("labels"),
    )


def to_array_column(columns: Sequence[str]) -> Column:
    """Combine the columns into a single array column."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def fit_models(
    df: DataFrame,
    keys: Sequence[str],
    learners: Mapping[str, Learner],
    horizons: Sequence[int],
    fitted_rows: slice | None = None,
) -> ModelSet:
    """Fit one model per series, learner and horizon on the rows labelled for that horizon.

    Missing features are imputed with the training median, which is stored with the model.
    ``fitted_rows`` is a date-ordered slice of training rows to score up front for ``fitted_values``.
    """
    train_df = build_training_rows(df, keys, horizons).drop("y_now")
    schema = _output_schema(
        train_df.select(*keys), from_arrow_schema(tasks.MODEL_FIELDS)
    )

    def fit(learner_group: Mapping[str, Learner], is_linear: bool) -> DataFrame:
        series_df = train_df if is_linear else _partition_tree_series(train_df, keys)
        fit_kwargs = {
            "learners": learner_group,
            "horizons": horizons,
            "fitted_rows": fitted_rows,
        }
        fit_fn = partial(tasks.fit_series, keys=keys, **fit_kwargs)
        return _map_groups(series_df, keys, fit_fn, schema, is_linear)

    return ModelSet(
        _union_by_learner_kind(learners, fit),
        tuple(keys),
        tuple(feature_columns(df, keys)),
        tuple(horizons),
        {name: isinstance(learner, Ridge) for name, learner in learners.items()},
    )


def fitted_values(models: ModelSet) -> DataFrame:
    """Return the stored in-sample predictions. Unlike ``predict``, this shuffles no tree models."""
    inline_sql = (
        "inline(arrays_zip(fitted_dates, fitted_values)) AS (date_input, y_hat)"
    )
    exploded_df = models.table.selectExpr(*models.keys, "model", "horizon", inline_sql)
    return exploded_df.withColumn("target_date", target_date())


def backtest(
    folded: DataFrame,
    keys: Sequence[str],
    learners: Mapping[str, Learner],
    horizons: Sequence[int],
    leak_free: bool = False,
) -> DataFrame:
    """Score each fold of ``build_training_rows`` with medians and models fitted on earlier rows.

    The last training labels are dated after the fold's first day. ``leak_free`` excludes those
    rows to prevent look-ahead leakage.
    """

    def score(learner_group: Mapping[str, Learner], is_linear: bool) -> DataFrame:
        fold_sets_df, group_keys = (
            _partition_linear_folds if is_linear else _partition_tree_folds
        )(folded, keys)
        passthrough_df = folded.drop("x").withColumn("fold_set", lit(0))
        score_fn = partial(
            tasks.score_folds,
            learners=learner_group,
            horizons=horizons,
            leak_free=leak_free,
        )
        schema = _output_schema(passthrough_df, from_arrow_schema(tasks.FOLD_FIELDS))
        return _map_groups(fold_sets_df, group_keys, score_fn, schema, is_linear)

    scored_df = _union_by_learner_kind(learners, score)
    cases = [
        f"WHEN {horizon} THEN labels[{index}]" for index, horizon in enumerate(horizons)
    ]
    y_true = expr(f"CASE horizon {' '.join(cases)} END")
    return _as_forecasts(scored_df, y_true).drop("labels", "fold_set")


def fold_fill_values(
    folded: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the median that ``backtest`` imputes and its value count, per fold and feature."""
    daily_df = folded.select(*keys, "date", "fold_no", "x")
    extra_fields = "fold_set int, value_counts array<bigint>, fill_values array<double>"
    fold_sets_df, group_keys = _partition_linear_folds(daily_df, keys)
    medians_df = fold_sets_df.groupBy(*group_keys).applyInArrow(
        tasks.fold_medians, _output_schema(daily_df.drop("x"), extra_fields)
    )
    zipped_sql = f"arrays_zip({string_array(features)}, value_counts, fill_values)"
    return medians_df.selectExpr(
        *keys, "fold_no", f"inline({zipped_sql}) AS (feature, value_count, fill_value)"
    )


def build_scoring_rows(df: DataFrame, models: ModelSet) -> DataFrame:
    """Cast the models' feature columns to double and assemble them into the vector ``x``."""
    if missing := [name for name in models.features if name not in df.columns]:
        raise ValueError(
            f"the feature table lacks columns that the models need: {missing}"
        )
    return coerce_numeric(df, models.features).withColumn(
        "x", to_array_column(models.features)
    )


def predict(
    df: DataFrame, models: ModelSet, inputs: Mapping[str, str] | None = None
) -> DataFrame:
    """Predict ``y_hat`` for each feature row, once per model and horizon of its series.

    Renames ``date`` to ``date_input`` and adds ``target_date`` and the label ``y_true``. To score
    custom feature vectors, pass ``inputs`` as ``{output column: vector column}``.
    """
    if inputs is None:
        df, inputs = build_scoring_rows(df, models), {"y_hat": "x"}
    scored_dfs = []
    if any(models.is_linear.values()):
        predictions = {
            name: expr(linear_prediction_sql(x)) for name, x in inputs.items()
        }
        joined_df = join_linear_models(df, models).withColumns(predictions)
        scored_dfs.append(
            joined_df.drop("fill_values", "intercept", "coefficients", *inputs.values())
        )
    if not all(models.is_linear.values()):
        scored_dfs.append(_predict_trees(df, models, inputs))
    return _as_forecasts(union_by_name(scored_dfs), label_for_horizon(df))


def join_linear_models(df: DataFrame, models: ModelSet) -> DataFrame:
    """Join each row to the linear model parameters on the series keys, and horizon if present."""
    params_df = models.table.where("coefficients IS NOT NULL").select(
        *models.keys, "model", "horizon", "fill_values", "intercept", "coefficients"
    )
    if not models.keys and "horizon" not in df.columns:
        df = df.withColumn("horizon", explode(lit(list(models.horizons))))
    return df.join(
        params_df, [name for name in (*models.keys, "horizon") if name in df.columns]
    )


def linear_prediction_sql(x: str = "x") -> str:
    """Build the SQL expression that scores the vector ``x`` on a ``join_linear_models`` row.

    Unrolling the sum term by term would generate a method too large for the JIT compiler.
    """
    terms_sql = f"transform({x}, (entry, i) -> coefficients[i] * coalesce(entry, fill_values[i], 0))"
    return f"aggregate({terms_sql}, intercept, (total, term) -> total + term)"


def linear_terms(models: ModelSet) -> DataFrame:
    """Return one row per linear model and term, omitting all-null features."""
    terms_sql = f"""arrays_zip(array_append({string_array(models.features)}, 'intercept'),
                           array_append(coefficients, intercept), fill_values)"""
    terms_df = models.table.where("coefficients IS NOT NULL").selectExpr(
        *models.keys,
        "horizon",
        f"inline({terms_sql}) AS (term, coefficient, fill_value)",
        "train_rows",
    )
    return terms_df.where("fill_value IS NOT NULL OR term = 'intercept'")


def _map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    group_fn: Callable[[Iterator[pa.Table]], Iterator[pa.Table]],
    schema: StructType,
    is_linear: bool,
) -> DataFrame:
    """Apply ``group_fn`` to whole groups. For trees, all groups in a partition are fit together.

    Input for tree models must therefore already be partitioned by ``group_keys``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in group_fn(
            tasks.iter_groups(batches, () if is_linear else group_keys)
        ):
            yield from result.to_batches()

    if is_linear or not group_keys:
        return df.groupBy(*group_keys).applyInArrow(process_batches, schema)
    return df.sortWithinPartitions(*group_keys).mapInArrow(process_batches, schema)


def _partition_tree_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by series to balance row counts, and thus work, across tasks."""
    return (
        df.repartitionByRange(_tree_task_count(df, df.count()), *keys) if keys else df
    )


def _partition_tree_folds(
    folded: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Partition fold sets, sizing tasks from the fold list so rows are replicated only once."""
    folded = materialize(folded, "folds")
    group_keys = (*keys, "fold_set")
    (num_train_rows,) = list_folds(folded, keys).agg(F.sum("train_rows")).first()
    fold_sets_df = expanding_train_sets(folded, keys, FOLD_SETS)
    return (
        fold_sets_df.repartition(
            _tree_task_count(folded, num_train_rows or 0), *group_keys
        ),
        group_keys,
    )


def _partition_linear_folds(
    folded: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Split only an unkeyed series across tasks, as replication costs more than a linear fit."""
    if keys:
        return expanding_train_sets(folded, keys, 1), keys
    fold_sets_df = expanding_train_sets(folded, keys, FOLD_SETS)
    return fold_sets_df.repartition(FOLD_SETS, "fold_set"), ("fold_set",)


def _tree_task_count(df: DataFrame, num_train_rows: int) -> int:
    """Choose a task count for tree training, whose cost Spark underestimates from data size.

    Each task writes its own model files and needs many series for batched boosting, so small jobs
    are sized for the current cores rather than for all that the cluster may scale up to.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = max(num_train_rows // (cores * TREE_ROWS_PER_TASK), MIN_WAVES)
    return min(cores * waves, estimate_parallelism(df.sparkSession) * MAX_WAVES)


def _predict_trees(
    df: DataFrame, models: ModelSet, inputs: Mapping[str, str]
) -> DataFrame:
    keys = models.keys
    vector_cols = list(inputs.values())
    passthrough_sql = ", ".join(
        quoted(name) for name in df.columns if name not in (*keys, *vector_cols)
    )
    packed_df = df.selectExpr(
        *keys, f"struct({passthrough_sql}) AS others", *vector_cols
    )
    extra_fields = [
        "model string",
        "horizon int",
        *(f"{name} double" for name in inputs),
    ]
    ensembles_df = models.table.where("coefficients IS NULL").drop(
        "fitted_dates", "fitted_values"
    )
    if keys:
        num_partitions = 2 * estimate_parallelism(df.sparkSession)
        packed_df, ensembles_df = (
            side.repartition(num_partitions, *keys)
            for side in (packed_df, ensembles_df)
        )
    cogrouped = packed_df.groupBy(*keys).cogroup(ensembles_df.groupBy(*keys))
    scored_df = cogrouped.applyInArrow(
        lambda series, ensembles: tasks.predict_series(series, ensembles, inputs),
        _output_schema(packed_df.drop(*vector_cols), ", ".join(extra_fields)),
    )
    return scored_df.select(*keys, "others.*", "model", "horizon", *inputs)


def _as_forecasts(scored_df: DataFrame, y_true: Column) -> DataFrame:
    renamed_df = scored_df.withColumnRenamed("date", "date_input")
    return renamed_df.withColumns({"target_date": target_date(), "y_true": y_true})


def _union_by_learner_kind(
    learners: Mapping[str, Learner],
    build_plan: Callable[[Mapping[str, Learner], bool], DataFrame],
) -> DataFrame:
    """Build one plan for the tree learners and one for the linear learners, and union them."""
    by_kind = {}
    for name, learner in learners.items():
        by_kind.setdefault(isinstance(learner, Ridge), {})[name] = learner
    return union_by_name(
        build_plan(by_kind[is_linear], is_linear) for is_linear in sorted(by_kind)
    )


def _output_schema(
    passthrough_df: DataFrame, extra_schema: StructType | str
) -> StructType:
    extra_schema = (
        StructType.fromDDL(extra_schema)
        if isinstance(extra_schema, str)
        else extra_schema
    )
    return StructType(passthrough_df.schema.toNullable().fields + extra_schema.fields)
