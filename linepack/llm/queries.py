"""Queries that run the corpus operators with default settings on the tables in a data directory.

Each query returns per-row counts and digests, so two runs or two copies of a corpus can be
compared without storing the texts again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from linepack.llm import (
    bpe,
    lines,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
    warc_reader,
)
from linepack.llm.frames import text_or_empty
from linepack.llm.secret_findings import bootstrap_findings
from linepack.llm.warc_writer import write_packages
from linepack.llm.words import tokenizer_path
from linepack.session import new_scratch_path
from linepack.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    cleaned = lines.remove_boilerplate(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, read them back and summarize each page's record."""
    manifest = write_packages(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    records = warc_reader.read_records(warc_reader.locate_records(manifest))
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    summaries = records.withColumns(payload_columns).select(
        "page_id", *payload_columns, "record_type", "record_id", "original_id"
    )
    return warc_reader.resolve_revisits(summaries, payload_columns).drop(
        "record_id", "original_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's smallest id (Hamming radius 3)."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes its language's certified rules."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return quality.assess_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "certified"),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )
