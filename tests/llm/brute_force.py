"""Brute-force reference implementations of the corpus operators."""

import hashlib
import os
import re
from collections import Counter

import xxhash
from tokenizers import Tokenizer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def simhash(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def find_near_duplicate_clusters(hashes, max_distance: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(hashes, edges)


def remove_repeated_spans(
    texts, min_length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the remaining bytes and the removed (start, end) spans for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + min_length]
        for data in encoded_texts
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if ngram_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"\1+", removal_mask)])
        )
    return results


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "(password|passwd|secret|token|api_?key)"
    )
    rules = [
        ("assign", keyword_pattern + "[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_baseline_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )
