"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import pytest

from corpus_pipeline import keep_known_languages, keep_one_of_near_copies


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_without_a_letter_are_dropped_with_and_without_known_languages(spark, lang):
    rows = [(1, "the cup of water", lang), (2, None, None), (3, "12 - 3² ½", None), (4, "", None), (5, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 5]


def test_one_of_near_copies_stays_when_ids_are_repeated(spark):
    a, b, c = "the first text of all", "another one about water", "a third with other words"
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (4, a), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (None, a)], key=str)
