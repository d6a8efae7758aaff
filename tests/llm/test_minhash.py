"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from martwright.llm import jobs, minhash
from martwright.llm.minhash import drop_near_duplicates, group_near_duplicates
from martwright.llm.shingles import ShingleSets
from martwright.llm.tasks import map_groups
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    compute_near_duplicate_rows,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = generate_text(0, 404).split()
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(words[:304]), " ".join(words[100:])]), 5
    )
    left_signature, right_signature = shingle_sets.signatures(2_000)
    assert shingle_sets.intersections()[0, 1] == 200
    assert np.allclose(
        (left_signature == right_signature).reshape(-1, 2).mean(axis=0), 0.5, atol=0.04
    )


def test_groups_match_brute_force_with_skewed_buckets(spark, as_if_large):
    edit_chain = [generate_text(1, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    original = generate_text(2, 200)
    words = generate_text(3, 24).split()
    close_variants = [apply_random_edits(original, 1 + i % 4, i) for i in range(60)]
    distant_variants = [
        apply_random_edits(apply_random_edits(original, 5, i // 2), 1, i)
        for i in range(30)
    ]
    at_threshold = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    short_texts = ["a b", "A\tb ", "a b c", "É b", "é b"]
    long_pair = [generate_text(4, 200_000), generate_text(4, 190_000)]
    texts = [
        *edit_chain,
        *close_variants,
        *distant_variants,
        *[original] * 50,
        *at_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = random.Random(0).sample(texts + long_pair, len(texts) + 2)
    groups_df = group_near_duplicates(documents(spark, texts), 0.85, block_documents=8)
    assert collect_by_id(groups_df) == compute_near_duplicate_rows(
        dict(enumerate(texts)), 85
    )


def test_skewed_bucket_with_shared_boilerplate_is_split_by_rare_shingles(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def counting_map_groups(tiles_df, *args):
        shuffled_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(minhash, "map_groups", counting_map_groups)
    texts = [
        f"{generate_text(0, 150)} {generate_text(seed, 40)}" for seed in range(1, 400)
    ]
    texts += [
        apply_random_edits(text, num_edits, 0)
        for text in texts[100:130]
        for num_edits in (2, 3)
    ]
    groups_df = group_near_duplicates(documents(spark, texts), 0.85, block_documents=1)
    assert collect_by_id(groups_df) == compute_near_duplicate_rows(
        dict(enumerate(texts)), 85
    )
    assert (
        len(shuffled_row_counts) == 2
        and sum(shuffled_row_counts) < len(texts) ** 2 / 10
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(0, 100)
    retained_rows = [
        (0, text),
        (1, "alone"),
        (3, None),
        (4, None),
        (5, "twice"),
        (None, text),
    ]
    duplicate_rows = [
        (2, apply_random_edits(text, 1, 0)),
        (2, apply_random_edits(text, 1, 0)),
        (5, "twice"),
    ]
    # Reuse the ids of a retained and a dropped row for unrelated texts, and a third for a duplicate.
    retained_rows += [(1, generate_text(1, 100)), (2, generate_text(2, 100))]
    duplicate_rows += [(5, text)]
    rows = [("mine", *row, 0, 1) for row in retained_rows + duplicate_rows]
    docs_df = create_df(
        spark, rows, "kept string, doc_id long, text string, number int, `meta.id` int"
    )
    assert bag(drop_near_duplicates(docs_df)) == bag(rows[: len(retained_rows)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert collect_by_id(
        jobs.minhash_duplicates(spark, small_dir)
    ) == compute_near_duplicate_rows(texts, 85)
