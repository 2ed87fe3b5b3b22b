"""Test that the label model recovers known accuracies and dependencies and the classifier generalizes beyond its voters.

All texts here, including the abusive ones, are synthetic test data.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyfleet.llm import queries, toxicity
from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.label_model import UNKNOWN, pack_votes, fit_label_model
from tallyfleet.llm.toxicity_files import load_model, save_model
from tallyfleet.llm.voters import VOTERS, Lexicon, VoterEnsemble, Pattern, word_hashes
from tests.llm.corpus import to_multiset, edge_case_rows, random_text, table

TOXIC_TERMS = (
    "idiot",
    "moron",
    "stupid",
    "pathetic",
    "scum",
    "vermin",
    "shut up",
    "bastard",
)
SLANG = ("grobnik", "zlorp")


def to_ragged(*texts: str) -> Ragged:
    return Ragged.of_bytes(pa.array(texts, pa.string()))


def make_toxic_text(seed: int, *words: str) -> str:
    return " ".join([random_text(seed, 20), *words, random_text(-seed, 20)])


@pytest.fixture(scope="module")
def unsupervised(spark):
    """Train a model without labels on a corpus where out-of-lexicon slang co-occurs with known toxic terms."""
    rng = random.Random(0)
    rows = [
        (seed, make_toxic_text(seed, *rng.sample(TOXIC_TERMS, 3), rng.choice(SLANG)))
        for seed in range(100, 250)
    ]
    rows += [
        (seed, make_toxic_text(seed, "thanks" * (seed % 3 == 0)))
        for seed in range(250, 1200)
    ]
    return toxicity.train_toxicity_model(table(spark, rows + edge_case_rows()))


def test_votes_match_word_count_and_regex_reference():
    ensemble = VoterEnsemble(
        [
            Pattern("shout", "!!"),
            Lexicon.of("one", "bad Mean"),
            Lexicon.of("two", "bad é", min_hits=2),
        ]
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["bad", "MEAN", "é", " ", " ", "!", "_", "x"], k=9))
        for _ in range(500)
    ]
    texts += ["", "bad " + "x " * 999, "bad " + "x " * 1000]

    def compute_votes(text):
        words = re.findall(r"[a-zé]+", text.lower())
        hits_one, hits_two = (
            sum(word in lexicon for word in words)
            for lexicon in (("bad", "mean"), ("bad", "é"))
        )
        return [hits_one >= max(1, len(words) / 1000), hits_two >= 2, "!!" in text]

    assert ensemble.votes(
        to_ragged(*texts), word_hashes(to_ragged(*texts))
    ).tolist() == list(map(compute_votes, texts))


def test_learned_lexicon_votes_leave_one_out_on_labelled_texts(spark):
    rows = (
        [("thrice", 1)] * 3
        + [("mostly", 1)] * 3
        + [("mostly", 0)]
        + [("plain", 0)] * 90
    )
    lexicons = toxicity._learn_lexicons(
        spark.createDataFrame(rows, "text string, label int"),
        toxicity.SupervisionConfig(),
    )
    texts = to_ragged("thrice", "thrice", "mostly", "mostly", "plain")
    votes = VoterEnsemble(lexicons[:1]).votes(
        texts, word_hashes(texts), np.array([UNKNOWN, 1, UNKNOWN, 0, 0])
    )
    assert votes.ravel().tolist() == [True, False, False, True, False]


def test_each_builtin_pattern_matches_only_its_example():
    examples = {
        "name_calling": "You're such a bore",
        "dismissal": "nobody likes you",
        "threat": "I will hurt you",
        "masked_abuse": "what an id10t",
        "shouting": "GO AWAY NOW!",
        "formal": "According to the minutes",
    }
    for voter in (voter for voter in VOTERS if isinstance(voter, Pattern)):
        assert voter.matches(to_ragged(*examples.values())).tolist() == [
            name == voter.name for name in examples
        ]


def test_recovers_accuracies_and_dependencies_without_labels(spark):
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.2
    rates = np.array(
        [[0.01, 0.02, 0.05, 0.03, 0.15, 0.5], [0.6, 0.5, 0.7, 0.4, 0.5, 0.1]]
    )
    votes = rng.random((len(y_true), 6)) < rates[y_true.astype(int)]
    correlated_votes = votes[:, [4, 4]] ^ (rng.random((len(y_true), 2)) < 0.02)
    votes, polarities = np.hstack([votes, correlated_votes]), [True] * 5 + [
        False,
        True,
        True,
    ]
    votes_df = spark.createDataFrame(
        pa.table({"ballot": pack_votes(votes), "label": np.full(len(y_true), UNKNOWN)})
    )
    model, naive_model = (
        fit_label_model(votes_df, polarities, min_correlation)
        for min_correlation in (0.2, 2)
    )

    expected = [
        (y_true[votes[:, voter]] == polarity).mean()
        for voter, polarity in enumerate(polarities)
    ]
    assert model.accuracies == pytest.approx(
        expected, abs=0.03
    ) and model.prior == pytest.approx(0.2, abs=0.02)
    dependencies = {
        (voter, parent)
        for voter, parent in enumerate(model.parents.tolist())
        if parent >= 0
    }
    assert (
        len(dependencies) == 2
        and set().union(*dependencies) == {4, 6, 7}
        and model.correlations[4, 6] > 0.8
    )
    error_rates = [
        ((fitted.posterior(votes) >= 0.5) != y_true).mean()
        for fitted in (model, naive_model)
    ]
    assert error_rates[0] < 0.06 and error_rates[1] > 2 * error_rates[0]


def test_known_labels_outweigh_voter_agreement_on_benign_topic(spark):
    rng = np.random.default_rng(0)
    y_true, has_topic = rng.random((2, 100_000)) < [[0.05], [0.3]]
    votes = rng.random((len(y_true), 9)) < 0.01 + 0.8 * np.column_stack(
        [y_true] * 3 + [y_true | has_topic] * 6
    )
    labels = np.where(np.arange(len(y_true)) < 4000, y_true, UNKNOWN)
    votes_df = spark.createDataFrame(
        pa.table({"ballot": pack_votes(votes), "label": labels})
    )
    weighted, unweighted = (
        fit_label_model(votes_df, [True] * 9, unknown_worth=weight)
        for weight in (1000, len(y_true))
    )
    assert weighted.prior == pytest.approx(0.05, abs=0.015) and unweighted.prior > 0.25
    assert weighted.accuracies[3:].max() < 0.5 < unweighted.accuracies[3:].min()


def test_classifier_learns_words_outside_voter_lexicons(unsupervised):
    # As many lexicon terms as the toxic training texts have, but none that appear in the training corpus.
    unseen_terms = "imbecile", "despicable", "maggot", "dimwit"
    texts = (
        make_toxic_text(1, *SLANG),
        make_toxic_text(2, *unseen_terms),
        make_toxic_text(3),
        make_toxic_text(4, "thanks", "kindly", "sorry"),
        "",
    )
    assert (unsupervised.score(to_ragged(*texts)) >= 0.5).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_score_is_sigmoid_of_weighted_word_rates(unsupervised):
    def get_weight(word):
        index = unsupervised.features.vocabulary.find(
            word_hashes(to_ragged(word))
        ).values[0]
        return (
            unsupervised.weights[index]
            + unsupervised.weights[len(unsupervised.features.vocabulary.words)]
        )

    margin = (
        unsupervised.bias + (2 * get_weight("idiot") + get_weight("zlorp")) * 100 / 400
    )
    text = "Idiot, IDIOT" + " x" * 397 + " zlorp"
    assert unsupervised.score(to_ragged(text)) == pytest.approx(
        1 / (1 + np.exp(-margin))
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, unsupervised):
    toxic_rows = [
        (20, make_toxic_text(20, *TOXIC_TERMS)),
        (None, random_text(5, 3000) + " idiot scum" * 60),
    ]
    docs = table(spark, edge_case_rows() + toxic_rows)
    scores = toxicity.score_toxicity(docs, unsupervised).collect()
    assert Counter(row.doc_id for row in scores if 0 <= row.score < 0.5) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert to_multiset(toxicity.drop_toxic(docs, unsupervised)) == to_multiset(
        table(spark, edge_case_rows())
    )


def test_saved_model_reproduces_scores_in_batch_and_streaming(
    spark, unsupervised, tmp_path
):
    model_path = f"{tmp_path}/model.json"
    docs_dir = f"{tmp_path}/documents.parquet"
    docs = table(
        spark,
        [*edge_case_rows(), (20, make_toxic_text(20, *SLANG)), (21, "GO AWAY NOW!")],
    )
    docs.write.parquet(docs_dir)
    save_model(spark, unsupervised, model_path)
    loaded_model = load_model(spark, model_path)
    expected = to_multiset(toxicity.score_toxicity(docs, unsupervised))
    assert (
        loaded_model.label_model.accuracies.tolist()
        == unsupervised.label_model.accuracies.tolist()
    )
    assert (
        to_multiset(
            queries.toxicity_scores(spark, str(tmp_path), model_path), "doc_id", "score"
        )
        == expected
    )

    writer = toxicity.score_toxicity(
        spark.readStream.schema(docs.schema).parquet(docs_dir), loaded_model
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/scores", checkpointLocation=f"{tmp_path}/position"
    )
    query.awaitTermination()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/scores")) == expected


def test_first_run_saves_model(spark, unsupervised, tmp_path, monkeypatch):
    for name in ("documents", "labels"):
        table(spark, []).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(
        toxicity, "train_toxicity_model", lambda docs, labels: unsupervised
    )
    queries.toxicity_scores(spark, str(tmp_path), f"{tmp_path}/models/first.json")
    assert (
        load_model(spark, f"{tmp_path}/models/first.json").weights.tolist()
        == unsupervised.weights.tolist()
    )


def test_save_and_load_reject_unrelated_file(spark, unsupervised, tmp_path):
    (tmp_path / "other.json").write_text("[]")
    with pytest.raises(FileExistsError):
        save_model(spark, unsupervised, f"{tmp_path}/other.json")
    with pytest.raises(ValueError, match="does not hold"):
        load_model(spark, f"{tmp_path}/other.json")


def test_learns_vocabulary_from_labels_and_ignores_invalid_labels(spark):
    rows = [
        (seed, make_toxic_text(seed, *SLANG * (seed % 8 == 0)))
        for seed in range(1, 800)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(1, 200)]
    labels += [(None, 1), (300, None), (301, 7), (8, 0), (-5, 1)]
    model = toxicity.train_toxicity_model(
        table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (model.score(to_ragged(*dict(rows).values())) >= 0.5).tolist() == [
        seed % 8 == 0 for seed, _ in rows
    ]


def test_model_trained_on_empty_corpus_scores_one_half(spark):
    model = toxicity.train_toxicity_model(
        table(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model.score(to_ragged("idiot", "")).tolist() == [0.5, 0.5]
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0


def test_drop_toxic_leaves_clean_corpus_unchanged(spark):
    docs = table(spark, edge_case_rows())
    assert to_multiset(
        toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs))
    ) == to_multiset(docs)


def test_toxicity_model_predicts_held_out_labels(spark, samples, monkeypatch):
    data_dir = str(samples / "sf0.1")
    original_train = toxicity.train_toxicity_model
    train_ids = set()

    def train_spy(docs, labels):
        train_ids.update(row.doc_id for row in labels.collect())
        return original_train(docs, labels)

    monkeypatch.setattr(toxicity, "train_toxicity_model", train_spy)
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert train_ids == {row.doc_id for row in scored if not row.held_out}
    confusion = Counter((row.toxic, row.predicted) for row in scored if row.held_out)
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 200 * confusion[0, 1]
    )
