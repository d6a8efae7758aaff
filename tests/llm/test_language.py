"""Tests for language identification. Synthetic languages are random words over an alphabet."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from martwright.llm import jobs
from martwright.llm.language import identify_language, train_language_model
from tests.llm.oracles import collect_by_id, documents, generate_text, read_table_rows
from tests.support import create_df

ALPHABETS = {"aa": "abcdefghij", "bb": "efghijklmn", "cc": "ijklmnöpqr"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(60)
    ]
    rows += [(None, "aa"), ("no language", None), ("12 34", "dd"), rows[0]]
    return train_language_model(create_df(spark, rows, "text string, lang string"))


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    texts = [
        generate_text(1_000, 30, alphabet)
        for alphabet in [*ALPHABETS.values(), "жзиклмнопрст"]
    ]
    predictions = collect_by_id(identify_language(documents(spark, texts), model))
    assert [(predictions[i].lang_pred, predictions[i].rejected) for i in range(3)] == [
        (lang, False) for lang in ALPHABETS
    ]
    assert predictions[3].rejected and predictions[3].lang_pred in ALPHABETS


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['cc'])}"
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(text, 7, "old") for text in (None, None, "", " \n", "12 ½ !!", "\u0301🙂")]
    docs_df = create_df(spark, rows, "text string, lang_pred int, score string")
    predictions = identify_language(docs_df, model).drop("text").collect()
    assert predictions == [("und", 0.0, True)] * len(rows)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_model = train_language_model(create_df(spark, [], "text string, lang string"))
    assert (
        identify_language(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), empty_model).count() == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    predictions = collect_by_id(jobs.document_languages(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2)
        for i, row in predictions.items()
    )
    labeled_rows = [
        (predictions[row["doc_id"]], row["lang"])
        for row in read_table_rows(medium_dir, "documents")
    ]
    outcomes = [
        (row.lang_pred == lang, row.score) for row, lang in labeled_rows if row.held_out
    ]
    is_correct, scores = zip(*outcomes)
    assert (
        np.mean(is_correct) >= 0.98
        and abs(np.mean(is_correct) - np.mean(scores)) < 0.03
    )
