"""Build packed training sequences from documents: ``spark-submit corpus_pipeline.py DATA OUT``.

Each stage reads the full output of the previous stage. Intermediate results are written as Parquet
tables in the shared working directory, so losing an executor recomputes at most part of one stage.

Edge cases: null or empty text fails the quality rules, and later stages treat it as empty. A null
language forms its own stratum, and a null source is not counted as a site. Duplicate rows pass
through until near-deduplication keeps one; ties are broken by smallest id, with nulls last.
Long texts are not truncated. Extra columns, regardless of name, pass through unchanged until the
packing stage, which ignores them. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from linepack.llm import lines, packing, quality, secrets, simhash
from linepack.llm.frames import store
from linepack.llm.queries import WORD_TOKENIZER, read_table
from linepack.llm.secret_findings import bootstrap_findings
from linepack.llm.words import tokenizer_path
from linepack.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds certified on ``labels``."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, keeping each in the first document containing it.

    Keeping the first occurrence preserves one copy of an article syndicated across many sources.
    """
    return _refresh_n_chars(lines.remove_boilerplate(docs, keep_first=True), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are linked when their SimHashes (3-word shingles) are within Hamming distance 3.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets detected by the base rules or a neural network trained on these documents."""
    model = secrets.train_secret_model(bootstrap_findings(docs))
    return _refresh_n_chars(secrets.redact_secrets(docs, model), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 4,096-token sequence."""
    chunks_df = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_n_chars(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the transformed text and select the columns of ``docs``."""
    return transformed_df.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    packed = run(get_session("corpus-pipeline"), options.data_dir)
    packing.assemble_sequences(packed).write.parquet(options.output)
