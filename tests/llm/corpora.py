"""Small test corpora covering edge cases. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x 漢字 😀😀  nbsp em \u0085 \x1c \x00 nul",
    "it's they're I'LL x'y '' 's\n\n\n  indented\ttab \r\n end  ",
    "a <|endoftext|>  <|endoftext|>b\n\n <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "1234567890 3.14 1,000 x=y+z; snake_case camelCase --flag ...!!! ",
    "a" * 5001,
    "ab " * 3000,
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """key key_ salt site line line_no line_hash bucket mask unique number group data
first end copies both changed stratum good quality crowded original digest block part""".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 14) -> str:
    """Generate lines of synthetic words. Texts from different seeds share no long substring."""
    rng = Random(seed)
    syllables = "ka lo mi ren tu sha vel dor é nis qua ob".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return documents with nulls in every column, a very long text, and duplicate rows and IDs."""
    rows = [
        (doc_id, text, "en", f"s{doc_id}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return rows + [
        (100, generate_text(100, 30_000), None, None),
        (101, generate_text(101, 80), "en", "s1"),
        (101, generate_text(101, 80), "en", "s1"),
        (101, generate_text(102, 80), "en", "s2"),
        (None, generate_text(103, 80), "en", "s3"),
        (None, None, None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column for each internal name not in ``df``. Maps cannot be compared or grouped."""
    map_column = create_map(lit("mine"), lit(1))
    return df.withColumns(
        {name: map_column for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples for comparing results that may contain nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
