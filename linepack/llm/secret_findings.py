"""Bootstrap labelled training data for the secret scanner when no reviewed findings exist.

The corpus is weakly labelled: matches of the assignment and access-key rules are positives, and
candidates that are plain words or dotted numbers are negatives. Bare hex strings stay unlabelled.
To cover formats the rules miss, synthetic credentials and hard negatives are also placed in
contexts sampled from the corpus. They are randomly generated and never written to a document.
"""

import base64
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linepack.llm.char_network import AFTER, BEFORE, Candidate
from linepack.llm.frames import text_or_empty
from linepack.llm.secret_rules import search, secret_part
from linepack.llm.tasks import Batches, map_batches

SCHEMA = "before string, value string, after string, is_secret boolean, origin string"
# Synthetic pairs added on top of the one per document, so small corpora have enough examples.
SYNTHETIC_PAIRS = 6000

_BENIGN_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[.-]|$))++|\d{1,4}(?:[.-]\d{1,4})++"
)
_ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented prefixes of access tokens.
_TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- AIza hf_ npm_ SG.".split()
)
# (prefix, suffix) pairs that surround a value in prose, code and config files.
_GENERIC_CONTEXTS = [
    ("", ""),
    ("", ""),
    ('"', '"'),
    ("(", ")"),
    ("value: ", ""),
    ('name = "', '"'),
]
_CREDENTIAL_CONTEXTS = [
    ("Bearer ", ""),
    ("key: ", ""),
    ('auth = "', '"'),
    ("pwd=", ""),
    ("user:", "@db"),
]
# Vocabulary for generating identifiers, paths, placeholders and neutral contexts.
_WORDS = """account application buffer cache client config configuration connection data default
documentation environment error example export file handler here index international item key
library list local manager message module name number object output page password processing
project request resource response server service settings source string system table test the
token update user value version view with your""".split()


def bootstrap_findings(
    docs: DataFrame, synthetic_pairs: int = SYNTHETIC_PAIRS
) -> DataFrame:
    """Build deterministic ``before, value, after, is_secret, origin`` rows from all ``docs``."""
    seeds = docs.sparkSession.range(synthetic_pairs, numPartitions=1).select(
        col("id").alias("seed")
    )
    findings = map_batches(
        docs.select(text_or_empty().alias("text")), _findings_from_texts, SCHEMA
    )
    return findings.unionByName(map_batches(seeds, _findings_from_seeds, SCHEMA))


def extract_candidate(text: str, start: int, end: int) -> Candidate:
    """Extract a span of ``text`` along with the surrounding context the network reads."""
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def _findings_from_texts(batches: Batches) -> Batches:
    for batch in batches:
        yield _to_record_batch(
            [
                row
                for text in batch["text"].to_pylist()
                for row in _extract_findings(text)
            ]
        )


def _findings_from_seeds(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for rng in map(Random, batch["seed"].to_pylist()):
            rows += _generate_synthetic_pair(
                " ".join(rng.choices(_WORDS, k=rng.randrange(12))), rng
            )
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["before", "value", "after", "is_secret", "origin"]
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)


def _extract_findings(text: str) -> Iterator[tuple]:
    spans, candidates = search(text)
    covered = bytearray(len(text))
    for kind, *span in spans:
        start, end = secret_part(text, kind, *span)
        covered[start:end] = b"\1" * (end - start)
        if kind != "hex":
            yield *extract_candidate(text, start, end), True, "corpus"
    for start, end in candidates:
        if not covered[start] and _BENIGN_PATTERN.fullmatch(text, start, end):
            yield *extract_candidate(text, start, end), False, "corpus"
    yield from _generate_synthetic_pair(text, Random(zlib.crc32(text.encode())))


def _generate_synthetic_pair(text: str, rng: Random) -> Iterator[tuple]:
    """Yield a secret and a hard negative at the same position, so it cannot leak the label."""
    position = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    before, _, after = extract_candidate(text, position, position)
    after = rng.choice(["", "\n" + after, ". " + after, " " + after, " " + after])
    for is_secret, value in (True, _generate_secret(rng)), (
        False,
        _generate_hard_negative(rng),
    ):
        use_credential_context = rng.random() < (0.5 if is_secret else 0.15)
        prefix, suffix = rng.choice(
            _CREDENTIAL_CONTEXTS if use_credential_context else _GENERIC_CONTEXTS
        )
        yield before + prefix, value, suffix + after, is_secret, "made up"


def _generate_secret(rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    match rng.randrange(8):
        case 0 | 1 | 2:
            return rng.choice(_TOKEN_PREFIXES) + random_string(_ALPHANUMERIC, 20, 48)
        case 3:
            return base64.b64encode(rng.randbytes(rng.randint(15, 48))).decode()
        case 4:
            return "eyJ{}.eyJ{}.{}".format(
                *(random_string(_ALPHANUMERIC + "-_", 16, 43) for _ in range(3))
            )
        case 5:
            return random_string(_ALPHANUMERIC + "!#$%^*", 14, 24)
        case 6:
            prefix = rng.choice(["AKIA", "ASIA"])
            return prefix + random_string(
                string.ascii_uppercase + string.digits, 16, 16
            )
    return random_string(_ALPHANUMERIC, 16, 64)


def _generate_hard_negative(rng: Random) -> str:
    words = rng.choices(_WORDS, k=rng.randint(2, 5))
    match rng.randrange(9):
        case 0:
            camel_case = words[0] + "".join(map(str.title, words[1:]))
            return camel_case + rng.choice(["", "", "2", "64"])
        case 1:
            return rng.choice(["_", "-", ".", "/", ""]).join(words)
        case 2:
            return rng.choice([str.upper, str.title])(
                rng.choice(["_", "-", ""]).join(words)
            )
        case 3:
            return (
                "/"
                + "/".join(words)
                + rng.choice(["", ".html", ".py", "/v2", "_2019.csv"])
            )
        case 4:
            return f"{rng.choice(['', '//www.', 'mail3.'])}{words[0]}.{words[1]}.com"
        case 5:
            return str(uuid.UUID(int=rng.getrandbits(128), version=4))
        case 6:
            return rng.choice("-./").join(
                str(rng.randrange(10**n)) for n in (4, 3, 2, 4)
            )
        case 7:
            return rng.choice([str.lower, str.title, str.upper])(
                _generate_pseudoword(rng)
            )
    return "{}-{}-{}.{}.{}".format(*words[:2], *map(rng.randrange, (20, 40, 9)))


def _generate_pseudoword(rng: Random) -> str:
    """Generate a pronounceable word from any letters, so rare spellings alone are not flagged."""
    onsets = rng.choices(string.ascii_lowercase, k=rng.randint(5, 7))
    return "".join(c + "".join(rng.sample("aeiou", rng.randint(1, 2))) for c in onsets)
