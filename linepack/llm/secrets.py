"""Detect credentials in text using base rules and a calibrated character-level network.

The network is trained on a bounded sample of labelled findings. Spark then scores all held-out
findings, and the score histogram is used both for calibration (Platt, 1999) and to select the
highest threshold that meets the required recall.
"""

from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from linepack.llm import char_network
from linepack.llm.char_network import Network, sigmoid
from linepack.llm.frames import unique_column_name, store, text_or_empty
from linepack.llm.secret_findings import extract_candidate
from linepack.llm.secret_rules import search, secret_part
from linepack.llm.tasks import apply_arrow_udf

MODEL_KIND = "model"
PLACEHOLDER = "[SECRET]"
MAX_TRAINING_FINDINGS = 24_000
MIN_RECALL = 0.995

_CONTEXT_COLUMNS = ("before", "value", "after")
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long,probability:double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "probability": "double"}
    )
)
# Histogram bins for held-out scores. Out-of-range scores are clamped to the outermost bins.
_BIN_WIDTH, _OUTER_BIN = 0.05, 2000


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and decision threshold.

    ``recall`` and ``false_alarms`` are the true and false positive rates on the held-out set.
    """

    network: Network
    slope: float
    intercept: float
    threshold: float
    recall: float
    false_alarms: float


def train_secret_model(
    findings: DataFrame,
    max_training: int = MAX_TRAINING_FINDINGS,
    min_recall: float = MIN_RECALL,
) -> SecretModel:
    """Train and calibrate a model on ``before, value, after, is_secret`` and optional ``origin``.

    A fifth of the values are held out. Training uses at most ``max_training`` of the other rows,
    balanced by label and origin (corpus or other). The threshold minimizes false positives while
    achieving ``min_recall`` on the held-out set. Unlabelled rows are ignored and null text is
    treated as empty. Both labels must occur in both splits.
    """
    origin = col("origin") if "origin" in findings.columns else lit(None)
    labelled = findings.dropna(subset="is_secret").select(
        *[text_or_empty(name).alias(name) for name in _CONTEXT_COLUMNS],
        col("is_secret").cast("boolean"),
        origin.eqNullSafe("corpus").alias("from_corpus"),
    )
    labelled = store(labelled, "findings")
    is_held_out = pmod(xxhash64("value"), lit(5)) == 0
    sample = _balanced_sample(labelled.filter(~is_held_out), max_training)
    if len({row.is_secret for row in sample}) < 2:
        raise ValueError(
            "training needs findings that are secrets and findings that are not"
        )
    network = char_network.train(
        [row[:3] for row in sample], [row.is_secret for row in sample]
    )

    score = apply_arrow_udf(
        labelled.sparkSession,
        partial(_score_candidates, network),
        "double",
        *_CONTEXT_COLUMNS,
    )
    max_bin = lit(_OUTER_BIN)
    bin_number = greatest(least(floor(score / _BIN_WIDTH), max_bin), -max_bin)
    histogram = (
        labelled.filter(is_held_out)
        .select(bin_number.alias("bin"), "is_secret")
        .groupBy("bin")
        .agg(count_if("is_secret"), count_if(~col("is_secret")))
    )
    bins, positives, negatives = np.array(sorted(histogram.collect())).reshape(-1, 3).T
    return calibrate(network, bins * _BIN_WIDTH, positives, negatives, min_recall)


def calibrate(
    network: Network,
    scores: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    min_recall: float,
) -> SecretModel:
    """Calibrate a model from held-out label counts per bin; ``scores`` are the lower bin edges."""
    if not positives.any() or not negatives.any():
        raise ValueError("calibration needs held-out findings of both labels")
    slope, intercept = _fit_platt_scaling(scores + _BIN_WIDTH / 2, positives, negatives)
    recalls = np.cumsum(positives[::-1])[::-1] / positives.sum()
    threshold = scores[recalls >= min_recall].max()
    is_flagged = scores >= threshold
    rates = [
        float(counts[is_flagged].sum() / counts.sum())
        for counts in (positives, negatives)
    ]
    return SecretModel(
        network, float(slope), float(intercept), float(threshold), *rates
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end, probability`` spans, sorted by start.

    Offsets are in code points, end exclusive. Every base rule match is included in full with a
    null probability, so an assignment includes its keyword. The network scores every candidate and
    adds a ``model`` span if it meets the threshold and is not fully covered by rule-based secrets.
    Spans with the same start follow rule order. Null or empty text yields no spans, and long text
    is scanned in full. No other column is read, so null ids, duplicate rows and empty tables pass
    through unchanged, except that an existing ``secrets`` column is replaced. No shuffle is needed.
    """
    spans = apply_arrow_udf(
        docs.sparkSession,
        partial(_scan_batch, model),
        _SPANS_TYPE,
        text_or_empty(text_col),
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace ``scan_secrets`` spans in ``text_col`` with ``placeholder``, merging overlaps.

    For assignments, only the value is redacted. Null text becomes an empty string. All rows and
    all other columns are preserved.
    """
    redact = partial(_redact_batch, model, placeholder)
    redacted_col = unique_column_name(docs, "changed")
    redacted = apply_arrow_udf(
        docs.sparkSession, redact, "string", text_or_empty(text_col)
    )
    with_redacted = docs.withColumn(redacted_col, redacted)
    return with_redacted.withColumn(
        text_col, coalesce(redacted_col, text_or_empty(text_col))
    ).drop(redacted_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    fields = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return concat_ws(",", fields)


def _balanced_sample(findings: DataFrame, limit: int) -> list:
    """Sample up to ``limit`` distinct rows by hash, so results do not depend on partitioning."""
    strata = findings.groupBy("is_secret", "from_corpus").count().collect()
    fraction = lit(0.0)
    for is_secret, from_corpus, size in strata:
        in_stratum = (col("is_secret") == is_secret) & (
            col("from_corpus") == from_corpus
        )
        fraction = when(in_stratum, limit / len(strata) / size).otherwise(fraction)
    sample_key = pmod(xxhash64(*_CONTEXT_COLUMNS), lit(2**40)) / 2**40
    return (
        findings.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key / fraction)
        .limit(limit)
        .collect()
    )


def _fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on scores. Label smoothing keeps it finite for separable classes."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([scores, np.ones_like(scores)])
    totals = positives + negatives
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = design.T * (totals * fitted * (1 - fitted)) @ design + 1e-3 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, design.T @ (targets - totals * fitted))
    return coefficients


def _score_candidates(network: Network, *context: pa.Array) -> pa.Array:
    return pa.array(network.scores(list(zip(*(part.to_pylist() for part in context)))))


def _find_secret_spans(model: SecretModel, texts: list[str]) -> list[list[tuple]]:
    matches = [search(text) for text in texts]
    positions = [
        (row, *span)
        for row, (_, candidates) in enumerate(matches)
        for span in candidates
    ]
    scores = model.network.scores(
        [extract_candidate(texts[row], *span) for row, *span in positions]
    )
    probabilities = sigmoid(model.slope * scores + model.intercept)
    spans_by_row = [[(*span, None) for span in spans] for spans, _ in matches]
    covered = {}
    for idx in np.flatnonzero(scores >= model.threshold):
        row, start, end = positions[idx]
        if row not in covered:
            covered[row] = _coverage_mask(texts[row], spans_by_row[row])
        if not covered[row][start:end].all():
            spans_by_row[row].append((MODEL_KIND, start, end, probabilities[idx]))
    return [sorted(spans, key=itemgetter(1)) for spans in spans_by_row]


def _coverage_mask(text: str, spans: list[tuple]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for *span, _ in spans:
        covered[slice(*secret_part(text, *span))] = True
    return covered


def _scan_batch(model: SecretModel, texts: pa.Array) -> pa.Array:
    return pa.array(_find_secret_spans(model, texts.to_pylist()), _ARROW_SPANS_TYPE)


def _redact_batch(model: SecretModel, placeholder: str, array: pa.Array) -> pa.Array:
    """Redact a batch, returning null for unchanged texts to avoid sending them back to the JVM."""

    def redact(text: str, spans: list[tuple]) -> str:
        transitions = np.diff(_coverage_mask(text, spans), prepend=False, append=False)
        bounds = [0, *np.flatnonzero(transitions), len(text)]
        return placeholder.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    texts = array.to_pylist()
    texts_with_spans = zip(texts, _find_secret_spans(model, texts))
    return pa.array(
        [redact(text, spans) if spans else None for text, spans in texts_with_spans],
        pa.string(),
    )
