"""Registry of the models available to the price and flow jobs, keyed by name."""

from collections.abc import Mapping, Sequence

from linepack.models.kernels.learners import Boosting, Forest, Learner, Ridge

PRICE_LEARNERS = {
    "gbm": Boosting(trees=100, rate=0.1, max_depth=3),
    "rf": Forest(trees=400),
}

FLOW_LEARNERS = {
    "hgb": Boosting(trees=100, rate=0.1, max_leaves=31, min_leaf=20, max_bins=255),
    "rf": Forest(trees=500),
    "ridge": Ridge(alpha=1.0),
}

RIDGE = {"ridge": FLOW_LEARNERS["ridge"]}


def select_learners(
    available: Mapping[str, Learner], names: Sequence[str]
) -> dict[str, Learner]:
    """Return the requested learners, failing fast if ``names`` is empty or has an unknown name."""
    if not names or any(name not in available for name in names):
        raise ValueError(f"models must be among {list(available)}, not {list(names)}")
    return {name: available[name] for name in names}
