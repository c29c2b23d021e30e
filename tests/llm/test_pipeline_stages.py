"""Stages of the corpus pipeline on texts made up for the test, with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CHANCE = random.Random(6)
WORDS = ["".join(CHANCE.choice("abcdefgh") for _ in range(CHANCE.randint(3, 8))) for _ in range(900)]
COLUMNS = "doc_id long, text string, n_chars long, kept string, row_key string"


def prose(n):
    return " ".join(CHANCE.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(55)
    texts = [prose(70) + " é " + shared + " � end", shared + " " + prose(50) + " �", prose(90), None, "", "call (212) 555-1234"]
    return shared, spark.createDataFrame([(i, t, len(t or ""), "k", "r") for i, t in enumerate(texts)], COLUMNS)


def test_shared_passages_are_cut_and_other_characters_stay(spark, docs):
    shared, table = docs
    before = {r.doc_id: r for r in table.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, table, "").collect()}
    assert set(after) == set(before) and all(r.kept == "k" and r.row_key == "r" for r in after.values())
    for i in (0, 1):
        assert shared[5:-5] not in after[i].text and "�" in after[i].text and after[i].n_chars == len(after[i].text)
    assert all(after[i].text == before[i].text for i in (2, 3, 4, 5))


def test_personal_data_goes_and_the_rest_stays(spark, docs):
    before = {r.doc_id: r.text for r in docs[1].collect()}
    after = {r.doc_id: r.text for r in corpus_pipeline.hide_personal_data(spark, docs[1], "").collect()}
    assert after.pop(5).startswith("call (") and before.pop(5) not in after.values() and after == before


def test_near_copies_keep_their_columns(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs[1].unionByName(docs[1]), "")
    assert kept.columns == docs[1].columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5]


def test_every_document_is_packed(spark, docs):
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs[1], "").collect()} == set(range(6))
