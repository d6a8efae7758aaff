"""End-to-end tests for the corpus pipeline. The insult and the email address are synthetic."""

from __future__ import annotations

from pyspark.sql.types import StructType

import corpus_pipeline
from martwright.llm import bpe
from martwright.llm.jobs import ENCODING_VOCABULARY
from martwright.llm.pretokens import vocabulary_path
from tests.llm.oracles import (
    SCHEMAS,
    build_tiktoken_encoding,
    generate_text,
    write_corpus,
)
from tests.support import bag


def test_pipeline_applies_every_stage(spark, tmp_path):
    def make_row(doc_id, text):
        return doc_id, text, None, text and len(text) or None, "mine", 7

    clean_texts = {i: f"the {generate_text(i, 60)}" for i in range(100)} | {
        100: None,
        101: "",
        None: "no id",
    }
    clean_texts[102] = generate_text(102, 200_000)
    toxic_texts = {
        i: f"the {generate_text(i, 20)} blorfing {generate_text(-i, 20)}"
        for i in range(200, 212)
    }
    dropped_texts = {
        300: clean_texts[5],
        301: f"{clean_texts[6]} more",
        302: f"{generate_text(302, 40)} {generate_text(999, 30)}",
    }
    pii_texts = {400: "Write to jo [at] example [dot] org today"}
    texts = clean_texts | toxic_texts | dropped_texts | pii_texts
    data_dir = write_corpus(
        tmp_path,
        documents=[make_row(*doc) for doc in [*texts.items(), (7, clean_texts[7])]],
        labels=[(i, int(i in toxic_texts)) for i in range(211)],
        benchmark=[(0, generate_text(999, 30))],
    )
    encode = build_tiktoken_encoding(
        bpe.read_ranks(vocabulary_path(ENCODING_VOCABULARY))
    ).encode_ordinary
    expected_rows = [
        make_row(i, text or "")
        for i, text in (clean_texts | {400: "Write to <EMAIL> today"}).items()
    ]
    columns = [*StructType.fromDDL(SCHEMAS["documents"]).names, "token_ids", "n_tokens"]
    result_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(result_df.columns) == sorted(columns)
    assert bag(result_df.select(columns)) == bag(
        (*row, encode(row[1]), len(encode(row[1]))) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
