"""Quality rules whose cutoffs are certified on labelled documents. Uses only built-in functions.

Two base rules are fixed. The others each limit a rate, and their cutoffs are found by "learn, then
test" (Angelopoulos et al., 2021). A third of the labels proposes the cutoffs that make the fewest
mistakes. On the held-out rest, each stratum loosens them step by step, until an exact binomial
test shows that together they reject at most ``max_false_rejection`` of its good documents.

The steps are nested, so testing them in sequence spends a stratum's error level only once, and
Bonferroni's correction divides that level among the strata. With the stated ``confidence``, the
limit thus holds in all strata at once, for good documents that pass the base rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from linepack.llm.frames import doc_key, let, unique_column_name, store, text_or_empty
from linepack.operators.skew import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Each rule limits the share that one count has of another.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "short_lines": ("n_lines", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Cutoffs are proposed on a grid of this many rates, and each step loosens them by this factor.
CUTOFF_GRID_SIZE = 200
RELAXATION_FACTOR = 1.05

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RiskConfig:
    """The guarantee to give, for each value of the column ``stratum``."""

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )


def assess_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """Per row: the columns of ``measure``, the ``failed_rules`` and whether it is ``kept``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels and ids are
    ignored, a repeated row counts once, and a document with both labels is good. Null and empty
    strata are one stratum. Where the labels are too few for the guarantee, only the base rules
    apply and ``certified`` is false. A rate equal to its cutoff passes. A null or empty text has
    no words and so fails. Other columns are ignored, and no rows give no rows.
    """
    measures = store(compute_quality_metrics(docs, risk.stratum), "measures")
    cutoffs = store(certify_cutoffs(measures, labels, risk), "cutoffs")
    limited = lookup_join(
        measures, cutoffs.select("stratum", "cutoffs"), ["stratum"], ["key"], "left"
    )
    failed = [when(_rule_rate(rule) > col("cutoffs")[rule], rule) for rule in RULES]
    return limited.select(
        *measures.columns,
        col("cutoffs").isNotNull().alias("certified"),
        array_compact(array(*failed)).alias("failed_rules"),
    ).withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """The rows of ``docs`` that ``assess_quality`` keeps, unchanged."""
    key = unique_column_name(docs, "key")
    verdicts = assess_quality(docs, labels, risk)
    rejected = verdicts.filter(~col("kept")).select(struct("key", "stratum").alias(key))
    keyed = docs.withColumn(key, struct(doc_key().alias("key"), _stratum(risk.stratum)))
    return keyed.join(rejected.distinct(), key, "left_anti").drop(key)


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``key``, ``stratum``, ``base_failed`` and these counts for every row.

    ``n_words`` and ``word_chars``: runs without ASCII white space, and their code points.
    ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters of that kind in the words.
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier one.
    ``n_repeat_words``: words inside any five-word window that the text has twice or more.
    """
    texts = docs.select(
        doc_key().alias("key"), _stratum(stratum), text_or_empty().alias("text")
    )
    words = regexp_extract_all("text", lit(_WORD), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    counts = let(
        words, lambda each: let(lines, lambda filled: _text_counts(each, filled))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return texts.select(
        "key.doc_id", "key", "stratum", inline(array(counts))
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)


def certify_cutoffs(
    measures: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> DataFrame:
    """``stratum, n_good, allowed, cutoffs`` for each stratum with enough good held-out documents.

    The ``cutoffs`` reject at most ``allowed`` of these ``n_good``. A useless rule has none.
    """
    grades = labels.groupBy("doc_id").agg(
        (F.max(col("quality").cast("int")) > 0).alias("good")
    )
    labelled = (
        measures.filter(~col("base_failed")).distinct().join(grades.dropna(), "doc_id")
    )
    labelled = store(labelled, "labelled")
    # Split by text, so that a held-out document has no copy among those that propose.
    proposes = pmod("key.text_hash", lit(3)) == 0
    proposal = propose_cutoffs(labelled.filter(proposes))

    excess = [_rule_rate(rule) / cutoff for rule, cutoff in proposal.items()]
    needed = ceil(log(RELAXATION_FACTOR, array_max(array(lit(1.0), *excess))))
    held_out = labelled.filter(~proposes & col("good"))
    steps = held_out.groupBy("stratum", needed.alias("step")).count()
    sizes = steps.groupBy("stratum").agg(F.sum("count").alias("n_good"))
    level = (1 - risk.confidence) / max(sizes.count(), 1)
    limits = with_allowed_failures(sizes, risk.max_false_rejection, level)

    from_loosest = Window.partitionBy("stratum").orderBy(desc("step"))
    chosen = (
        steps.join(limits, "stratum")
        .withColumn("rejected_below", F.sum("count").over(from_loosest))
        .filter(col("rejected_below") > col("allowed"))
        .groupBy("stratum", "n_good", "allowed")
        .agg(F.pow(lit(RELAXATION_FACTOR), F.max("step")).alias("factor"))
    )
    cutoffs = [(col("factor") * lit(proposal.get(rule))).alias(rule) for rule in RULES]
    return chosen.select(
        "stratum", "n_good", "allowed", struct(*cutoffs).alias("cutoffs")
    )


def propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Add the most useful rule and cutoff, for as long as one rejects more bad than good rows.

    A rule gets no credit for what earlier ones reject, so none is stricter than it has to be.
    """
    proposal = {}
    while best := _find_best_cutoff(
        labelled, [rule for rule in RULES if rule not in proposal]
    ):
        proposal[best.rule] = best.cutoff
        labelled = labelled.filter(_rule_rate(best.rule) <= best.cutoff)
    return proposal


def _find_best_cutoff(labelled: DataFrame, rules: list[str]) -> Row | None:
    """It lies midway between the rates on either side of it. Of equals, the loosest wins."""
    cells = [
        struct(
            lit(rule).alias("rule"),
            ceil(_rule_rate(rule) * CUTOFF_GRID_SIZE).alias("cell"),
        )
        for rule in RULES
    ]
    from_highest = Window.partitionBy("rule").orderBy(desc("cell"))
    gap = col("cell") - 1 + lead("cell").over(from_highest)
    return (
        labelled.select("good", inline(array(*cells)))
        .filter(col("rule").isin(rules))
        .groupBy("rule", "cell")
        .agg(F.sum(when(col("good"), -1).otherwise(1)).alias("net"))
        .withColumns(
            {
                "gain": F.sum("net").over(from_highest),
                "cutoff": gap / (2 * CUTOFF_GRID_SIZE),
            }
        )
        .filter((col("gain") > 0) & (col("cutoff") > 0))
        .orderBy(desc("gain"), desc("cutoff"), "rule")
        .first()
    )


def with_allowed_failures(sizes: DataFrame, rate: float, level: float) -> DataFrame:
    """Add ``allowed``, the greatest k with P[Binomial(n_good, rate) <= k] <= level, per stratum.

    A stratum without such a k is left out. The probabilities follow from the ratios of successive
    terms; those over 12 standard deviations from the mean are below a double's precision.
    """
    n, k = col("n_good"), col("k")
    reach = 12 * sqrt(n * rate * (1 - rate)) + 50
    first = greatest(floor(n * rate - reach), lit(0))
    last = ceil(n * rate + reach)
    ratio = when(k > first, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(0.0)
    whole = Window.partitionBy("stratum")
    upward = whole.orderBy("k")
    return (
        sizes.withColumn("k", explode(sequence(first, least(last, n))))
        .withColumn("log_term", F.sum(ratio).over(upward))
        .withColumn("term", exp(col("log_term") - F.max("log_term").over(whole)))
        .withColumn("tail", F.sum("term").over(upward) / F.sum("term").over(whole))
        .filter(col("tail") <= level)
        .groupBy("stratum", "n_good")
        .agg(F.max("k").alias("allowed"))
    )


def _stratum(column: str) -> Column:
    return text_or_empty(col(column).cast("string")).alias("stratum")


def _rule_rate(rule: str) -> Column:
    part, whole = RULES[rule]
    return col(part) / greatest(col(whole), lit(1))


def _text_counts(words: Column, lines: Column) -> Column:
    def from_characters(characters: Column, unusual: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(characters),
            "n_symbols": regexp_count(unusual, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(unusual, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(unusual, lit(r"[^\p{L}\p{M}]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def from_joined(characters: Column) -> Column:
        unusual = regexp_replace(characters, "[a-z]+", "")
        return let(unusual, lambda rest: from_characters(characters, rest))

    return let(concat_ws("", words), from_joined)


def _count_repeated_words(words: Column) -> Column:
    """Distinct hashes prove that no window repeats. Only the other texts sort their windows."""
    n_windows = size(words) - (WINDOW_WORDS - 1)
    starts = sequence(lit(0), n_windows - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + place] for place in range(WINDOW_WORDS)]

    def phrase(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (own["words"] == before["words"]) | (own["words"] == after["words"])

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        def fresh(start: Column, at: Column) -> Column:
            return least(start - get(repeated, at - 1), lit(WINDOW_WORDS))

        return aggregate(transform(repeated, fresh), lit(0), lambda total, n: total + n)

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(transform(starts, phrase)), repeated_starts), covered)
        )
    )
