"""Per-task training, fold scoring and prediction on the Arrow rows of each series.

Each row stores its features in the list column ``x``, and one label per horizon in ``labels``.
Each horizon uses only the rows that have a label for it.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linepack.models.kernels.learners import FittedModel, Learner

MODEL_FIELDS = pa.schema(
    {
        "model": pa.string(),
        "horizon": pa.int32(),
        "train_rows": pa.int64(),
        "fill_values": pa.list_(pa.float64()),
        "intercept": pa.float64(),
        "coefficients": pa.list_(pa.float64()),
        "tree_weight": pa.float64(),
        "piece": pa.int32(),
        "node_feature": pa.binary(),
        "node_value": pa.binary(),
        "fitted_dates": pa.list_(pa.date32()),
        "fitted_values": pa.list_(pa.float64()),
    }
)
FOLD_FIELDS = pa.schema([*list(MODEL_FIELDS)[:3], ("y_hat", pa.float64())])

# Forest size scales with series length and reaches megabytes, so chunk the nodes into small rows.
NODES_PER_CHUNK = 8192
NODE_TYPES = {"node_feature": np.int16, "node_value": np.float64}
# Limits on a batch of fits passed to a learner, which may span series, folds and horizons.
# Large batches let it boost fits of similar length together. The cell limit bounds memory use.
FITS_AT_ONCE, CELLS_AT_ONCE = 256, 2_000_000


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one date-ordered table per key. The batches must already be sorted by ``keys``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        key_changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            key_changed |= np.diff(batch[key].dictionary_encode("encode").indices) != 0
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            yield [batch[key][start] for key in keys], batch[start:end]

    chunks = (chunk for batch in filter(len, batches) for chunk in split_by_key(batch))
    for _, group in groupby(chunks, itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in group]).sort_by("date")


def fit_series(
    series: Iterable[pa.Table],
    keys: Sequence[str],
    learners: Mapping[str, Learner],
    horizons: Sequence[int],
    fitted_rows: slice | None,
) -> Iterator[pa.Table]:
    """Fit one model per series, learner and horizon, skipping horizons that have no labels."""

    def prepare_fits(rows: pa.Table) -> Iterator[tuple]:
        x = to_matrix(rows["x"])
        days = rows["date"].cast(pa.int32()).to_numpy()
        for horizon, label in zip(horizons, to_matrix(rows["labels"]).T):
            if (has_label := ~np.isnan(label)).any():
                imputed = impute(x[has_label], fill_values := medians(x[has_label]))
                yield (horizon, days[has_label], imputed, fill_values), (
                    imputed,
                    label[has_label],
                )

    methods = {name: learner.fit_each for name, learner in learners.items()}
    for rows, results in _run_fits(series, prepare_fits, methods):
        records = []
        for (horizon, days, imputed, fill_values), name, model in results:
            header, *chunks = serialize_model(
                name, horizon, len(imputed), fill_values, model
            )
            if fitted_rows is not None:
                header["fitted_dates"] = days[fitted_rows]
                header["fitted_values"] = model.predict(imputed[fitted_rows])
            records += [header, *chunks]
        models = pa.Table.from_pylist(records, MODEL_FIELDS)
        yield _take_with_columns(rows.select(keys), [0] * len(models), models)


def serialize_model(
    name: str,
    horizon: int,
    train_rows: int,
    fill_values: np.ndarray,
    model: FittedModel,
) -> list[dict]:
    """Serialize a model to ``MODEL_FIELDS`` rows: a header followed by any chunks of tree nodes."""
    model_key = {"model": name, "horizon": horizon}
    header = model_key | {
        "train_rows": train_rows,
        "fill_values": [None if np.isnan(median) else median for median in fill_values],
        "intercept": model.intercept,
        "coefficients": model.coefficients,
        "tree_weight": model.tree_weight,
    }
    if model.tree_weight is None:
        return [header]
    chunks = []
    for chunk_no, start in enumerate(
        range(0, len(model.node_value), NODES_PER_CHUNK), start=1
    ):
        span = slice(start, start + NODES_PER_CHUNK)
        nodes = {
            column: getattr(model, column)[span].tobytes() for column in NODE_TYPES
        }
        chunks.append(model_key | nodes | {"piece": chunk_no})
    return [header, *chunks]


def score_folds(
    series: Iterable[pa.Table],
    learners: Mapping[str, Learner],
    horizons: Sequence[int],
    leak_free: bool,
) -> Iterator[pa.Table]:
    """Predict each fold's rows, refitting the imputation medians and models on earlier rows."""

    def prepare_fits(rows: pa.Table) -> Iterator[tuple]:
        x = to_matrix(rows["x"])
        labels = to_matrix(rows["labels"])
        days = rows["date"].to_numpy()
        for fold, (horizon, label) in product(
            _fold_indices(rows), zip(horizons, labels.T.copy())
        ):
            train_end = days.searchsorted(
                days[fold[0]] - (horizon if leak_free else 1), side="right"
            )
            train, test = (
                idx[~np.isnan(label[idx])] for idx in (np.arange(train_end), fold)
            )
            if len(train) and len(test):
                imputed = impute(x[: fold[-1] + 1], medians(x[train]))
                yield (horizon, len(train), test), (
                    imputed[train],
                    label[train],
                    imputed[test],
                )

    methods = {name: learner.fit_predict_each for name, learner in learners.items()}
    for rows, results in _run_fits(series, prepare_fits, methods):
        indices, records = [], []
        for (horizon, train_rows, test), name, y_hat in results:
            indices += test.tolist()
            metadata = {"model": name, "horizon": horizon, "train_rows": train_rows}
            records += [metadata | {"y_hat": value} for value in y_hat.tolist()]
        scored = pa.Table.from_pylist(records, FOLD_FIELDS)
        yield _take_with_columns(rows.drop_columns(["x"]), indices, scored)


def fold_medians(rows: pa.Table) -> pa.Table:
    """Return each fold's first row with every feature's non-null count and median over prior rows."""
    rows = rows.sort_by("date")
    x = to_matrix(rows["x"])
    starts = [fold[0] for fold in _fold_indices(rows)]
    counts = [np.count_nonzero(~np.isnan(x[:start]), axis=0) for start in starts]
    fill_values = pa.array([medians(x[:start]) for start in starts], from_pandas=True)
    return _take_with_columns(
        rows.drop_columns(["x"]),
        starts,
        {"value_counts": counts, "fill_values": fill_values},
    )


def predict_series(
    rows: pa.Table, model_table: pa.Table, inputs: Mapping[str, str]
) -> pa.Table:
    """Return every row once per tree model, with a prediction for each ``{output: input}`` column."""
    models = model_table.filter(pc.field("piece").is_null())
    outputs = {name: [np.empty(0)] for name in inputs}
    for header in models.to_pylist() if len(rows) else []:
        model = _deserialize_tree_model(header, model_table)
        fill_values = np.array(header["fill_values"], float)
        for name, column in inputs.items():
            outputs[name].append(
                model.predict(impute(to_matrix(rows[column]), fill_values))
            )
    model_of_row = np.arange(len(models)).repeat(len(rows))
    new_columns = {
        name: models[name].take(model_of_row) for name in ("model", "horizon")
    }
    new_columns |= {
        name: np.concatenate(predictions) for name, predictions in outputs.items()
    }
    indices = np.tile(np.arange(len(rows)), len(models))
    return _take_with_columns(
        rows.drop_columns(list(inputs.values())), indices, new_columns
    )


def cross_products(
    rows: pa.RecordBatch, centres: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    """Compute each horizon's Gram matrix of an intercept column and the centred columns of ``x``.

    Missing values are imputed with the centre. The results are additive across row partitions.
    """
    x = to_matrix(rows["x"])
    row_horizons = rows["horizon"].to_numpy()
    products = []
    for horizon, centre in centres.items():
        centred = np.insert(
            np.nan_to_num(x[row_horizons == horizon] - centre), 0, 1.0, axis=1
        )
        products.append((centred.T @ centred).ravel())
    return pa.record_batch(
        {"horizon": pa.array(centres.keys(), pa.int32()), "products": products}
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, with nulls as NaN."""
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def medians(x: np.ndarray) -> np.ndarray:
    """Return the exact median of each column's non-missing values, or NaN if it has none."""
    sorted_x = np.sort(x, axis=0)
    column = np.arange(x.shape[1])
    count = np.count_nonzero(~np.isnan(x), axis=0)
    return sorted_x[(count - 1) // 2, column] / 2 + sorted_x[count // 2, column] / 2


def impute(x: np.ndarray, fill_values: np.ndarray) -> np.ndarray:
    """Replace NaN with ``fill_values``. A feature with no fill value is excluded by zeroing it."""
    return np.where(np.isnan(fill_values), 0.0, np.where(np.isnan(x), fill_values, x))


def _run_fits(
    series: Iterable[pa.Table],
    prepare_fits: Callable[[pa.Table], Iterator[tuple]],
    methods: Mapping[str, Callable[..., Iterator]],
) -> Iterator[tuple[pa.Table, Iterator[tuple]]]:
    """Yield each series that has fits, with a ``(metadata, name, result)`` per fit and method.

    ``prepare_fits`` yields each fit's metadata and arrays. Methods get arrays batched across series.
    """

    def iter_results() -> Iterator[tuple]:
        pending = (
            (source, *fit)
            for source in enumerate(series)
            for fit in prepare_fits(source[1])
        )
        for batch in _batch_fits(pending):
            sources, batch_metadata, arrays = zip(*batch)
            result_iters = {
                name: method(*zip(*arrays)) for name, method in methods.items()
            }
            for (source, metadata), name in product(
                zip(sources, batch_metadata), result_iters
            ):
                yield source, (metadata, name, next(result_iters[name]))

    for (_, rows), group in groupby(iter_results(), itemgetter(0)):
        yield rows, map(itemgetter(1), group)


def _batch_fits(fits: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch fits by count and total array size. The last element of each fit holds its arrays."""
    batch, num_cells = [], 0
    for fit in fits:
        batch.append(fit)
        num_cells += sum(array.size for array in fit[-1])
        if len(batch) == FITS_AT_ONCE or num_cells >= CELLS_AT_ONCE:
            yield batch
            batch, num_cells = [], 0
    if batch:
        yield batch


def _deserialize_tree_model(header: dict, model_table: pa.Table) -> FittedModel:
    """Rebuild a tree model from its header row and its node chunks in ``model_table``."""
    matches_model = (pc.field("model") == header["model"]) & (
        pc.field("horizon") == header["horizon"]
    )
    chunks = model_table.filter(matches_model & pc.field("piece").is_valid()).sort_by(
        "piece"
    )
    nodes = {
        name: np.frombuffer(b"".join(chunks[name].to_pylist()), dtype)
        for name, dtype in NODE_TYPES.items()
    }
    return FittedModel(header["intercept"], tree_weight=header["tree_weight"], **nodes)


def _fold_indices(rows: pa.Table) -> list[np.ndarray]:
    """Return the row indices of each fold. Training-only rows have a null ``fold_no``."""
    fold_no = rows["fold_no"].fill_null(0).to_numpy()
    return [np.flatnonzero(fold_no == fold) for fold in np.unique(fold_no[fold_no > 0])]


def _take_with_columns(
    rows: pa.Table, indices: Sequence[int], new_columns: pa.Table | dict
) -> pa.Table:
    """Select the rows at ``indices`` and append ``new_columns``."""
    selected = rows.take(pa.array(indices, pa.int64()))
    new_columns = pa.table(new_columns)
    return pa.table(
        selected.columns + new_columns.columns,
        selected.column_names + new_columns.column_names,
    )
