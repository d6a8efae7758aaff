"""Naive reference implementations of the corpus operators, plus test data helpers."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql.types import StructType

from martwright.llm.levenshtein import LEET_SUBSTITUTIONS
from martwright.llm.pretokens import SPLIT_PATTERN
from tests.support import create_df, write_table

# The documents table has two extra columns whose names collide with operator output columns.
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long, score string, item_id int",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Synthetic edge cases for tokenization, decoding and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "x",
    "12345 ... !!!",
    "it's they're 'tis I'LL we've ''s 'll'd",
    "tabs\tand  two blanks \n\n  and\u00a0others\u2003\u0085 \x1c end  ",
    "naïve cafe\u0301 ẞ İstanbul ½ ²³ ٣٤ 一二三 日本語 🙂🙂 \U0001e5d0",
    "nul\x00byte \x00 and\ufeffmark",
    "a<|endoftext|> b <|endoftext|><|endoftext|>\n<|endoftext",
]


def documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def write_corpus(data_dir, **tables) -> str:
    """Write the corpus tables. Omitted tables are empty, and missing values are null."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        write_table(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate synthetic text from random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def edit_distance(word: str, term: str) -> int:
    """Compute edit distance with transpositions. Repeated letters and leetspeak cost 1 in total."""

    @cache
    def distance(i: int, j: int, obfuscated: bool) -> int:
        if not i or not j:
            return i + j
        is_match = word[i - 1] == term[j - 1]
        is_leet_match = obfuscated and word[i - 1] + term[j - 1] in LEET_SUBSTITUTIONS
        costs = [
            distance(i - 1, j - 1, obfuscated) + (not is_match and not is_leet_match),
            distance(i - 1, j, obfuscated) + (not (is_match and obfuscated)),
            distance(i, j - 1, obfuscated) + 1,
        ]
        if min(i, j) > 1 and word[i - 2 : i] == term[j - 2 : j][::-1]:
            costs.append(distance(i - 2, j - 2, obfuscated) + 1)
        return min(costs)

    return min(
        distance(len(word), len(term), obfuscated) + obfuscated
        for obfuscated in (False, True)
    )


def find_connected_components(ids, edges) -> dict:
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def build_shingle_set(text: str | None) -> set:
    lower = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_near_duplicate_rows(texts: dict, min_jaccard_pct: int) -> dict:
    shingles = {doc_id: build_shingle_set(text) for doc_id, text in texts.items()}
    edges = []
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= min_jaccard_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    components = find_connected_components(shingles, edges)
    return {
        i: (i, len(shingles[i]), components[i], components[i] == i) for i in shingles
    }


def compute_embedding_dedup_rows(vectors: np.ndarray, min_cosine: float = 0.9) -> dict:
    vectors_f64 = vectors.astype(np.float64)
    unit = vectors_f64 / np.linalg.norm(vectors_f64, axis=1, keepdims=True)
    adjacency = (unit @ unit.T >= min_cosine) & ~np.eye(len(unit), dtype=bool)
    components = find_connected_components(
        range(len(unit)), np.argwhere(adjacency).tolist()
    )
    return {
        i: (i, adjacency[i].sum(), min_id, min_id == i)
        for i, min_id in components.items()
    }


def remove_repeated_substrings(
    texts: list, width: int
) -> list[tuple[int, int, int, bytes]]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        remaining = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append((len(data), len(data) - len(remaining), num_spans, remaining))
    return results


def find_repeated_word_spans(
    texts: list, width: int
) -> list[tuple[int, list[int], list[int]]]:
    """Return each text's count of words in repeated n-grams and span start/end byte offsets."""
    words_by_doc = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    ngrams_by_doc = [
        [
            tuple(word[0] for word in words[i : i + width])
            for i in range(len(words) - width + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for doc_words, doc_ngrams in zip(words_by_doc, ngrams_by_doc):
        repeat_positions = [
            i for i, doc_ngram in enumerate(doc_ngrams) if counts[doc_ngram] > 1
        ]
        covered = {position + i for position in repeat_positions for i in range(width)}
        starts = [doc_words[i].start() for i in sorted(covered) if i - 1 not in covered]
        ends = [doc_words[i].end() for i in sorted(covered) if i + 1 not in covered]
        results.append((len(covered), starts, ends))
    return results


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_unobfuscated_pii(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(value)))
        )
        return (
            13 <= len(get_digits(value)) <= 19
            and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
