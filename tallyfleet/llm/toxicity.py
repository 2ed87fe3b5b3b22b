"""A toxicity classifier trained by weak supervision.

Lexicon and regex voters vote on every document. A generative label model estimates their accuracies and correlations
and assigns each document a soft label. A logistic regression trained on those labels generalises, through
co-occurrence, to words that no voter covers. Labelled documents are optional: they are used to learn additional
lexicons of discriminative words and to anchor the label model.

Text is never shuffled. Training scans the corpus four times, and scoring scans it once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfleet.llm.arrays import Ragged
from tallyfleet.llm.documents import (
    Columns,
    map_texts,
    text_or_empty,
    iter_text_slices,
    select_texts,
)
from tallyfleet.llm.label_model import (
    UNKNOWN,
    LabelModel,
    pack_votes,
    fit_label_model,
    sigmoid,
)
from tallyfleet.llm.voters import (
    VOTERS,
    Lexicon,
    VoterEnsemble,
    Pattern,
    Vocabulary,
    Voter,
    word_hashes,
)
from tallyfleet.session import add_package_to_worker_path
from tallyfleet.sources.folders import materialize, scratch_scope

TOXIC_SCORE = 0.5

# Word counts are normalised to a text of this many words. Shorter texts keep their raw counts.
_PASSAGE_WORDS = 100

# Fixed-point scale for soft labels. Summing integers makes the result independent of aggregation order.
_PARTS = 1000

# Per-word thresholds for lexicons learnt from labels: (minimum evidence, minimum share of toxic documents).
_LEARNT_LEXICONS = {
    "likely": (6.5, 0.6),
    "proven": (11, 0.6),
    "exclusive": (11, 0.9),
    "leaning": (11, 0.3),
}

# Each learnt lexicon yields one voter per level: (minimum hits, minimum share of a text's words).
_LEARNT_LEVELS = {"present": (1, 0.002), "repeated": (2, 0.005), "dense": (2, 0.012)}

# Maps a batch, its texts and their word hashes to the probability that each text is toxic.
LabellingFunction = Callable[[pa.RecordBatch, Ragged, Ragged], np.ndarray]


@dataclass(frozen=True)
class SupervisionConfig:
    """Voters and hyperparameters for training the classifier.

    At most `max_labels` supplied labels are used, sampled by a hash of their id; votes, word counts and the regression
    cover all documents. The classifier has a weight for every word in a toxic lexicon, and for at most `max_words`
    others: those associated with toxic documents with a log-likelihood ratio of at least `min_evidence` and a toxic
    document share of at least `min_toxic_share`. `l2` is the regularisation strength, relative to the summed loss.
    """

    voters: Sequence[Voter] = VOTERS
    max_labels: int = 100_000
    max_words: int = 2**16
    min_evidence: float = 10.0
    min_toxic_share: float = 0.25
    l2: float = 0.1


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts the term frequency of each vocabulary word, their sum, and a match indicator for each pattern.

    The sum feature gives lexicon words unseen in training the baseline weight shared by all vocabulary words.
    """

    vocabulary: Vocabulary
    patterns: Sequence[Pattern]

    @property
    def size(self) -> int:
        return len(self.vocabulary.words) + 1 + len(self.patterns)

    def of(self, texts: Ragged, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each text's sparse feature vector as sorted indices and their values."""
        word_indices = self.vocabulary.find(words)
        n_words = len(self.vocabulary.words)
        row_offsets = word_indices.owners() * self.size
        flat_indices = [row_offsets + word_indices.values, row_offsets + n_words]
        for feature_index, pattern in enumerate(self.patterns, n_words + 1):
            flat_indices.append(
                np.flatnonzero(pattern.matches(texts)) * self.size + feature_index
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, indices = np.divmod(flat_indices, self.size)
        scale = np.where(
            indices > n_words,
            1,
            _PASSAGE_WORDS / np.maximum(words.lengths(), _PASSAGE_WORDS)[rows],
        )
        return (
            Ragged(indices, np.searchsorted(rows, np.arange(len(words.offsets)))),
            counts * scale,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained linear classifier, with its label model and voter names retained for inspection."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float
    voters: Sequence[str]
    label_model: LabelModel

    def score(self, texts: Ragged) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices, values = self.features.of(texts, word_hashes(texts))
        margins = np.bincount(
            indices.owners(),
            self.weights[indices.values] * values,
            len(texts.offsets) - 1,
        )
        return sigmoid(self.bias + margins)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    supervision: SupervisionConfig = SupervisionConfig(),
) -> ToxicityModel:
    """Train a classifier on all documents and optional `labels` (columns: doc_id, and toxic as 0 or 1).

    Labels that are null, have a null id or match no document are ignored; duplicate ids take the maximum label.
    Null texts are treated as empty, long texts are not truncated, and documents are not deduplicated. An empty corpus
    produces a model that scores every text 0.5.
    """
    spark = docs.sparkSession
    corpus = _with_labels(docs, labels, supervision)
    voters = list(supervision.voters)
    with scratch_scope(spark):
        if labels is not None:
            voters += _learn_lexicons(
                corpus.filter(F.col("label") != UNKNOWN), supervision
            )
        ensemble = spark.sparkContext.broadcast(VoterEnsemble(voters))

        def compute_votes(batch: pa.RecordBatch, texts: Ragged) -> Columns:
            return (
                pack_votes(
                    ensemble.value.votes(
                        texts, word_hashes(texts), batch["label"].to_numpy()
                    )
                ),
                batch["label"],
            )

        votes_df = map_texts(corpus, compute_votes, "ballot long, label int")
        label_model = fit_label_model(
            votes_df, [voter.toxic for voter in ensemble.value.voters]
        )

        def compute_soft_labels(
            batch: pa.RecordBatch, texts: Ragged, words: Ragged
        ) -> np.ndarray:
            gold_labels = batch["label"].to_numpy()
            return np.where(
                gold_labels == UNKNOWN,
                label_model.posterior(ensemble.value.votes(texts, words)),
                gold_labels,
            )

        selected_words, *_ = _select_discriminative_words(
            corpus, compute_soft_labels, supervision.min_evidence, supervision
        )
        lexicon_words = (
            lexicon.words for lexicon in ensemble.value.lexicons if lexicon.toxic
        )
        extractor = FeatureExtractor(
            Vocabulary(selected_words, *lexicon_words), ensemble.value.patterns
        )
        weights, bias = _fit_logistic_regression(
            corpus, compute_soft_labels, extractor, supervision.l2
        )
    return ToxicityModel(
        extractor,
        weights,
        bias,
        [voter.name for voter in ensemble.value.voters],
        label_model,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and `score`, the probability that the text is toxic, for each input row. Does not shuffle.

    A score depends only on the full text. Null and empty texts score the same as any text with no matching features.
    Duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs),
        lambda batch, texts: (batch["doc_id"], broadcast_model.value.score(texts)),
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, preserving all columns. Does not shuffle."""
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity_score(column: pa.Array) -> pa.Array:
        scores = [
            broadcast_model.value.score(texts)
            for _, texts in iter_text_slices([pa.record_batch({"text": column})])
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.filter(toxicity_score(text_or_empty()) < threshold)


def _with_labels(
    docs: DataFrame, labels: DataFrame | None, supervision: SupervisionConfig
) -> DataFrame:
    """Return each document's text and `label`, using UNKNOWN for documents with no sampled label."""
    if labels is None:
        return select_texts(docs).select("text", F.lit(UNKNOWN).alias("label"))
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(supervision.max_labels)
    )
    return (
        select_texts(docs)
        .join(F.broadcast(materialize(sample)), "doc_id", "left")
        .drop("doc_id")
        .fillna(UNKNOWN)
    )


def _learn_lexicons(
    labelled_df: DataFrame, supervision: SupervisionConfig
) -> list[Lexicon]:
    def get_gold_labels(batch: pa.RecordBatch, *_: Ragged) -> np.ndarray:
        return batch["label"].to_numpy()

    lowest_threshold = min(evidence for evidence, _ in _LEARNT_LEXICONS.values())
    words, *word_stats = _select_discriminative_words(
        labelled_df,
        get_gold_labels,
        lowest_threshold,
        supervision,
        without=(0, 1, UNKNOWN),
    )
    lexicons = []
    for name, (min_evidence, min_toxic_share) in _LEARNT_LEXICONS.items():
        *leave_one_out, lexicon_words = (
            words[(evidence >= min_evidence) & (share >= min_toxic_share)]
            for evidence, share in word_stats
        )
        for level, (min_hits, min_share) in _LEARNT_LEVELS.items():
            lexicons.append(
                Lexicon(
                    f"{name}_{level}",
                    lexicon_words,
                    True,
                    min_hits,
                    min_share,
                    leave_one_out,
                )
            )
    return lexicons


def _select_discriminative_words(
    corpus: DataFrame,
    label_fn: LabellingFunction,
    min_evidence: float,
    supervision: SupervisionConfig,
    without: Sequence[int] = (UNKNOWN,),
) -> list:
    """Return the words most strongly associated with toxic documents, followed by (evidence, toxic share) pairs.

    There is one pair of arrays per label in `without`, computed by leaving out one of each word's documents with that
    label; UNKNOWN leaves none out. Words are filtered and ranked using the first pair.
    """

    def count_word_documents(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        words = word_hashes(texts)
        scaled_labels = np.rint(_PARTS * label_fn(batch, texts, words))
        encoded = pa.array(words.values).dictionary_encode()
        pairs = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
        rows, codes = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)
        return (
            encoded.dictionary,
            np.bincount(codes),
            np.bincount(codes, scaled_labels[rows]).astype(np.int64),
        )

    def relative_entropy(share: Column, base_rate: float) -> Column:
        return F.zeroifnull(share * F.log(share / base_rate))

    sums = [F.sum(name).alias(name) for name in ("documents", "toxic")]
    counts_df = materialize(
        map_texts(corpus, count_word_documents, "word long, documents long, toxic long")
        .groupBy("word")
        .agg(*sums)
    )
    n_pairs, scaled_toxic_total = counts_df.agg(*sums).fillna(0).first()
    base_rate = (scaled_toxic_total / _PARTS + 1) / (n_pairs + 2)

    def build_stat_columns(held_out_label: int) -> list[Column]:
        n_clean, n_toxic = (
            F.col("documents") - F.col("toxic") / _PARTS,
            F.col("toxic") / _PARTS,
        )
        n_clean, n_toxic = (
            F.greatest(count - int(held_out_label == label), F.lit(0))
            for label, count in enumerate([n_clean, n_toxic])
        )
        n_documents = n_clean + n_toxic
        share = F.zeroifnull(F.try_divide(n_toxic, n_clean + n_toxic))
        return [
            n_documents
            * (
                relative_entropy(share, base_rate)
                + relative_entropy(1 - share, 1 - base_rate)
            )
            * F.signum(share - base_rate),
            share,
        ]

    stat_columns = [column for label in without for column in build_stat_columns(label)]
    evidence, share, *_ = stat_columns
    candidates_df = counts_df.filter(
        (evidence >= min_evidence) & (share >= supervision.min_toxic_share)
    )
    top_words_df = (
        candidates_df.orderBy(evidence.desc(), "word")
        .limit(supervision.max_words)
        .select("word", *stat_columns)
    )
    words, *stats = (column.to_numpy() for column in top_words_df.toArrow().columns)
    return [words, *batched(stats, 2)]


def _fit_logistic_regression(
    corpus: DataFrame,
    label_fn: LabellingFunction,
    extractor: FeatureExtractor,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise expected loss. Each text counts towards both classes, weighted by probability."""
    broadcast_extractor = corpus.sparkSession.sparkContext.broadcast(extractor)

    def build_examples(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        words = word_hashes(texts)
        indices, values = broadcast_extractor.value.of(texts, words)
        return (
            indices.to_lists(),
            Ragged(values, indices.offsets).to_lists(),
            label_fn(batch, texts, words),
        )

    # Label smoothing keeps the bias finite when the corpus contains only one class.
    smoothed_label = 1e-4 + (1 - 2e-4) * F.col("toxic")
    training_df = materialize(
        map_texts(
            corpus,
            build_examples,
            "indices array<int>, values array<double>, toxic double",
        )
        .groupBy("indices", "values")
        .agg(F.array(F.sum(1 - smoothed_label), F.sum(smoothed_label)).alias("weights"))
        .select("indices", "values", F.posexplode("weights").alias("label", "weight"))
    )
    n_documents = training_df.agg(F.sum("weight")).first()[0]
    if not n_documents:
        return np.zeros(extractor.size), 0.0
    # Spark SQL has no sparse vector constructor, so round-trip the VectorUDT fields through JSON.
    vector_struct = F.struct(
        F.lit(0).alias("type"), F.lit(extractor.size).alias("size"), "indices", "values"
    )
    parsed = F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=l2 / n_documents, standardization=False, maxIter=40
    )
    model = estimator.fit(
        training_df.select(parsed["vector"].alias("features"), "label", "weight")
    )
    return model.coefficients.toArray(), model.intercept
