"""Removes boilerplate: lines that many different sites carry. Uses only built-in functions.

A line's spread is the number of distinct sites on which it occurs. HyperLogLog sketches estimate
it in fixed space per line, however common the line is, and can be merged across crawls. Only the
lines whose estimate is too close to the threshold to tell are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from linepack.llm.frames import join_on_doc_key, doc_key, let, store, text_or_empty
from linepack.operators.skew import lookup_join

MIN_SITES = 10
SKETCH_BITS = 12
# How many standard errors an estimate must lie from the threshold to be trusted.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """``docs`` with each line that occurs on ``min_sites`` or more sites taken out of ``text``.

    Adds ``removed_lines``, the numbers of those lines, from 0. With ``keep_first`` a line stays in
    the document with the smallest id, so that a widely syndicated article survives once.

    Lines end at ``\\n`` and are compared without outer white space; blank ones always stay. A null
    site counts as no site, but its documents are cleaned too. Every row is returned, also one
    with no text left, a repeated one or one with a null id, which is never the first. A null text
    becomes empty. Other columns pass unchanged, and no rows give no rows.
    """
    lines = store(explode_lines(docs, site), "lines")
    spread = find_boilerplate_lines(lines, min_sites, sketch_bits)
    common = store(spread.select("line_hash", "first_doc_id"), "boilerplate")
    hits = lookup_join(lines, common, ["line_hash"], ["key", "line_no"])
    if keep_first:
        is_first = col("key.doc_id") == col("first_doc_id")
        hits = hits.filter(~is_first.eqNullSafe(True))
    numbers = sort_array(collect_set("line_no")).alias("removed_lines")
    marked = join_on_doc_key(docs, hits.groupBy("key").agg(numbers))
    removed = col("removed_lines")
    return marked.withColumns(
        {
            "text": when(removed.isNull(), text_or_empty()).otherwise(
                _remove_lines(removed)
            ),
            "removed_lines": coalesce(removed, array().cast("array<int>")),
        }
    )


def explode_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """``key, site, line_no, line_hash`` of each line that is not blank. The hash has 128 bits."""
    keyed = docs.select(
        doc_key().alias("key"),
        col(site).cast("string").alias("site"),
        text_or_empty().alias("text"),
    )
    lines = keyed.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    trimmed = btrim("line", lit(" \t\r\f\v"))
    return lines.filter(col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "key", "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per ``line_hash``, a ``sketch`` of its sites and the ``first_doc_id`` that has it."""
    # Sketches skip empty strings, and a site may be named so.
    site = concat(lit("/"), "site")
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg(site, sketch_bits).alias("sketch"),
        F.min("key.doc_id").alias("first_doc_id"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """``line_hash, first_doc_id, n_sites, is_exact`` of lines on ``min_sites`` sites or more."""
    if min_sites < 2:
        raise ValueError(
            "min_sites must be at least 2, or every line would be boilerplate"
        )
    margin = math.ceil(
        min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimates = build_site_sketches(lines, sketch_bits).select(
        "line_hash", "first_doc_id", hll_sketch_estimate("sketch").alias("n_sites")
    )
    likely = store(
        estimates.filter(col("n_sites") >= min_sites - margin), "line-spread"
    )
    is_clear = col("n_sites") >= min_sites + margin
    doubtful = likely.filter(~is_clear).drop("n_sites")
    counted = (
        lookup_join(lines, doubtful, ["line_hash"], ["key", "line_no"])
        .groupBy("line_hash", "first_doc_id")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return counted.unionByName(
        likely.filter(is_clear).withColumn("is_exact", lit(False))
    )


def _remove_lines(removed: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    return let(split(text_or_empty(), "\n"), rejoin)
