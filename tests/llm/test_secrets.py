"""Tests for the secret scanner. All credentials in this file are synthetic."""

import numpy as np
import pytest

from linepack.llm import char_network, secrets
from linepack.llm.secret_findings import bootstrap_findings
from tests.llm.brute_force import find_baseline_secrets
from tests.llm.corpora import make_edge_case_rows, generate_text

FRAGMENTS = "PassWord|token|api_key|APIKEY|ſecret|=|:| |\"|'|AKIA|ABCDEFG7|0123abcd|-|.|é|#|\n|x"
UNKNOWN_FORMATS = [
    ("curl -H 'Authorization: Bearer ", "Zk3Qm9TxV7bN2cLp5RwY8dHs4JfA", "' -X GET"),
    ("kalo miren ", "ghp_x7Kq2MvN9tRb4WzL8cYd1FhJ6sPa3GeU5oTi", " tusha"),
    ("postgres://admin:", "vR7#kP2mX9!qLw4Z", "@db.example.org"),
]
TEXT_WITHOUT_SECRETS = """The internationalization of /usr/local/share/documentation/index.html took until
2019-04-30-1200, see getApplicationContext and MAX_CONNECTION_COUNT at www.example.org/downloads."""


@pytest.fixture(scope="module")
def model(odd_docs):
    return secrets.train_secret_model(bootstrap_findings(odd_docs))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = char_network.Network(
        *(w.astype(float) for w in char_network.init_network(rng))
    )
    symbols, _ = char_network.encode_windows(UNKNOWN_FORMATS)
    labels = np.arange(len(symbols)) % 2

    def compute_loss() -> float:
        logits = network.forward(symbols)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(network, network.gradient(symbols, labels)):
        initial_loss = compute_loss()
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )
        weights -= step


def test_windows_fully_cover_long_candidate():
    symbols, candidate_indices = char_network.encode_windows(
        [("", "a" * 99 + "Z", ""), ("", "short", "")]
    )
    assert candidate_indices.tolist() == [0, 0, 0, 0, 1]
    assert symbols[3, char_network.BEFORE + char_network.BODY - 1] % 129 == ord("Z")


def test_holdout_recall_meets_minimum_with_low_false_positive_rate(model):
    assert model.recall >= secrets.MIN_RECALL and model.false_alarms < 0.01


def test_calibration_recovers_true_odds_and_higher_recall_lowers_threshold():
    scores = np.arange(-100, 100) * 0.05
    positives = np.round(1000 * char_network.sigmoid(2 * (scores + 0.025) - 1))
    low_recall, high_recall = (
        secrets.calibrate(None, scores, positives, 1000 - positives, r)
        for r in (0.5, 0.999)
    )
    assert (low_recall.slope, low_recall.intercept) == pytest.approx((2, -1), abs=0.02)
    assert (
        high_recall.threshold < low_recall.threshold
        and high_recall.false_alarms > low_recall.false_alarms
    )
    assert 0.999 <= high_recall.recall < 0.9992 and 0.5 <= low_recall.recall < 0.512


def test_model_detects_unknown_formats_and_ignores_prose(model, numbered):
    texts = ["".join(parts) for parts in UNKNOWN_FORMATS] + [
        TEXT_WITHOUT_SECRETS,
        generate_text(7, 3000),
    ]
    rows = secrets.scan_secrets(numbered(texts), model).collect()
    actual = [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]
    assert actual == [[("model", value)] for _, value, _ in UNKNOWN_FORMATS] + [[], []]


def test_baseline_spans_are_preserved_and_overlaps_are_redacted_once(model, numbered):
    prefix = generate_text(1, 20_000) + ' 😀 Token = "'
    docs_df = numbered([prefix + '00ff00ff00ff00ff00" and secret: aaaaaaaaaaaa', None])
    spans = secrets.scan_secrets(docs_df, model).first().secrets
    offset = len(prefix)
    assert [span[:3] for span in spans] == [
        ("assign", offset - 9, offset + 18),
        ("hex", offset, offset + 18),
        ("assign", offset + 24, offset + 44),
    ]
    redacted = [row.text for row in secrets.redact_secrets(docs_df, model).collect()]
    assert redacted == [prefix + '[SECRET]" and secret: [SECRET]', ""]


def test_edge_case_rows_match_baseline(model, odd_docs):
    rows = secrets.scan_secrets(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        [span[:3] for span in row.secrets] == find_baseline_secrets(row.text)
        for row in rows
    )
    assert secrets.redact_secrets(odd_docs, model).columns == odd_docs.columns


def test_training_rejects_single_class_findings(table):
    rows = [(None, f"value{n}", None, True) for n in range(30)] + [
        ("", "unlabelled", "", None)
    ]
    findings_df = table(
        "before string, value string, after string, is_secret boolean", *rows
    )
    with pytest.raises(ValueError, match="training needs"):
        secrets.train_secret_model(findings_df)


def test_empty_input_returns_no_rows(model, no_docs):
    assert secrets.scan_secrets(no_docs, model).collect() == []
