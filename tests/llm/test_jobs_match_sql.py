"""Test the MinHash and embedding searches against all-pairs SQL on tables with unique ids."""

from __future__ import annotations

import pytest

from martwright.llm import jobs
from martwright.registry import load_expected_sql
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    compute_near_duplicate_rows,
    generate_text,
    write_corpus,
)
from tests.support import query_duckdb, bag


@pytest.mark.parametrize("job", [jobs.minhash_duplicates, jobs.embedding_duplicates])
def test_similarity_search_matches_reference_sql(spark, medium_dir, job):
    columns, rows = query_duckdb(medium_dir, load_expected_sql(job), SCHEMAS)
    result_df = job(spark, medium_dir)
    assert result_df.columns == columns and bag(result_df) == bag(rows)


def test_reference_sql_groups_transitively_and_handles_edge_cases(tmp_path):
    texts = dict(
        enumerate(
            [
                *(generate_text(0, num_words) for num_words in (100, 88, 78)),
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    chained_vectors = [[1.0, 0.0], [1.0, 0.4], [1.0, 0.9]]
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, 0.0, 0.0],
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=texts.items(),
        embeddings=enumerate(chained_vectors + edge_case_vectors),
    )
    _, groups = query_duckdb(
        data_dir, load_expected_sql(jobs.minhash_duplicates), SCHEMAS
    )
    assert bag(groups) == bag(compute_near_duplicate_rows(texts, 85).values())
    _, groups = query_duckdb(
        data_dir, load_expected_sql(jobs.embedding_duplicates), SCHEMAS
    )
    connected_rows = [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False)]
    assert sorted(groups) == connected_rows + [(i, 0, i, True) for i in range(3, 9)]
