"""Tests that FTRL updates follow the published rule and that the classifier is accurate on held-out documents."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.ftrl import Ftrl
from tallyfleet.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table

# Synthetic word-level corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda word: f"{word} |",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} " * 4,
)


def example(doc_id: int) -> tuple[str, int]:
    text = random_text(doc_id, 40)
    return (
        (" ".join(map(TEXT_CORRUPTIONS[doc_id % 3], text.split())), 0)
        if doc_id % 4 == 0
        else (text, 1)
    )


def to_ragged(texts) -> Ragged:
    return Ragged.of_bytes(pa.array(texts))


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def train(spark, rows, **options):
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(300)] + [
        (None, 0),
        (301, None),
        (10**6, 0),
        (1, 1),
    ]
    return train_quality_model(
        table(spark, rows, **options),
        make_labels_df(spark, labels),
        training=TrainingConfig(400, 150),
    )


@pytest.fixture(scope="module")
def rows():
    return [(doc_id, example(doc_id)[0]) for doc_id in range(500)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return train(spark, rows)


def test_ftrl_updates_match_per_coordinate_rule():
    ftrl, (texts, labels) = Ftrl(hash_bits=8), zip(*map(example, range(30)))
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(feature):
        thresholded = math.copysign(max(abs(z[feature]) - ftrl.l1, 0), z[feature])
        return -thresholded / (
            (ftrl.beta + math.sqrt(n[feature])) / ftrl.alpha + ftrl.l2
        )

    def predict_proba(vector):
        return 1 / (
            1
            + math.exp(
                -sum(get_weight(feature) * value for feature, value in vector.items())
            )
        )

    vectors = [
        {0: 1}
        | {
            feature: count / len(row)
            for feature, count in Counter(row.ravel().tolist()).items()
        }
        for row in ftrl.features(to_ragged(texts)).rows()
    ]
    for vector, label in zip(vectors, labels):
        error = predict_proba(vector) - label
        for feature, value in vector.items():
            sigma = (
                math.sqrt(n[feature] + (error * value) ** 2) - math.sqrt(n[feature])
            ) / ftrl.alpha
            z[feature] += error * value - sigma * get_weight(feature)
            n[feature] += (error * value) ** 2

    state = np.zeros((2, ftrl.n_features))
    ftrl.learn(*state, to_ragged(texts), np.array(labels))
    assert ftrl.score(ftrl.weights(*state), to_ragged(texts)) == pytest.approx(
        list(map(predict_proba, vectors))
    )


def test_features_are_independent_of_adjacent_texts():
    texts = ["a b", "a b", "", "b", "b b", "a, a, a,", " "]
    batch_features = [row.tolist() for row in Ftrl().features(to_ragged(texts)).rows()]
    assert batch_features == [
        Ftrl().features(to_ragged([text])).values.tolist() for text in texts
    ]


def test_features_map_one_to_one_to_unigrams_and_bigrams():
    text = (
        f"{random_text(1, 80)} Again, again again!! so be so be é{random_text(2, 80)}"
    )
    words = re.findall(r"[0-9A-Za-z\x80-\uffff]+|[^0-9A-Za-z\x80-\uffff\s]+", text)
    bigrams = list(zip([None, *words], words))
    repeat_flags = [
        bigram[0] == bigram[1] or bigram == earlier
        for bigram, earlier in zip(bigrams, [None, None, *bigrams])
    ]
    ngrams = [
        *words,
        *(
            () if is_repeat else bigram
            for bigram, is_repeat in zip(bigrams, repeat_flags)
        ),
    ]
    hashes = Ftrl(hash_bits=40).features(to_ragged([text])).values.T.ravel().tolist()
    assert len(hashes) == len(ngrams) and len(set(zip(ngrams, hashes))) == len(
        set(ngrams)
    ) == len(set(hashes))


def test_texts_without_words_score_zero(spark, model):
    docs = table(spark, enumerate([None, "", " \n", "!" * 5000, "é"]))
    assert [
        row.score > 0
        for row in score_documents(docs, model).orderBy("doc_id").collect()
    ] == [False] * 4 + [True]


def test_unlabelled_documents_are_classified_and_filtered_correctly(spark, rows, model):
    docs = table(spark, rows[300:])
    assert to_multiset(drop_low_quality(docs, model)) == to_multiset(
        docs.filter("doc_id % 4 != 0")
    )


def test_model_is_independent_of_partitioning(spark, rows, model):
    assert (train(spark, rows[::-1], partitions=1).weights == model.weights).all()


def test_edge_case_scores_depend_only_on_text(spark, model):
    expected = [
        model.ftrl.score(model.weights, to_ragged([text or ""]))[0]
        for _, text in edge_case_rows()
    ]
    assert all(0 <= score <= 1 for score in expected)
    doc_ids = [doc_id for doc_id, _ in edge_case_rows()]
    assert to_multiset(
        score_documents(table(spark, edge_case_rows()), model)
    ) == Counter(zip(doc_ids, expected))


def test_empty_training_set_keeps_all_documents(spark):
    docs = table(spark, edge_case_rows())
    assert to_multiset(
        drop_low_quality(docs, train_quality_model(docs, make_labels_df(spark, [])))
    ) == to_multiset(docs)
    assert score_documents(table(spark, []), train(spark, [])).count() == 0
