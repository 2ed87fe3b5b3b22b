"""Train a document quality classifier and use it to score and filter a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm.documents import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_or_empty,
    iter_text_slices,
    select_texts,
)
from tallyfleet.llm.ftrl import Ftrl
from tallyfleet.session import add_package_to_worker_path

MIN_SCORE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size, parallelism and number of epochs for training.

    The model is fitted on at most `max_labels` labelled documents, sampled by a hash of doc_id. In each epoch, every
    worker starts from the shared state and runs online updates on its partition; the resulting states are averaged.
    """

    max_labels: int = 48_000
    labels_per_worker: int = 8_000
    epochs: int = 3


@dataclass(frozen=True)
class QualityModel:
    """A trained model: the FTRL settings, which define the feature space and its size, and the fitted weights."""

    ftrl: Ftrl
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: Ftrl = Ftrl(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit the model to `labels` (doc_id, quality of 0 or 1) using text features only, independent of partitioning.

    Null labels and labels with a null or unmatched doc_id are ignored. If a doc_id has several labels, the lowest is
    used, and duplicate documents count as separate examples. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.max_labels)
    )
    n_workers = max(1, math.ceil(sampled_labels.count() / training.labels_per_worker))
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .repartitionById(n_workers, F.pmod(F.hash("doc_id"), F.lit(n_workers)))
        .sortWithinPartitions(F.xxhash64("doc_id", "text"))
        .persist()
    )
    state = np.zeros((2, ftrl.n_features), np.float32)
    try:
        for _ in range(training.epochs):
            state = _train_epoch(examples, ftrl, state)
    finally:
        examples.unpersist()
    return QualityModel(ftrl, ftrl.weights(*state))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per input row with doc_id and `score`, the probability of label 1. Does not shuffle.

    The score depends only on the text, which may be of any length. Texts that are null, empty or only whitespace and
    symbols score 0, unless the model had no training examples. Duplicate rows and null doc_ids pass through, and empty
    input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        select_texts(docs),
        lambda batch, texts: (
            batch["doc_id"],
            model_bc.value.ftrl.score(model_bc.value.weights, texts),
        ),
        "doc_id long, score double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving all columns. Does not shuffle."""
    return docs.filter(_score_column(docs.sparkSession, model) >= min_score)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    add_package_to_worker_path(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality_score(column: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": column})])
        scores = [
            model_bc.value.ftrl.score(model_bc.value.weights, texts)
            for _, texts in slices
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality_score(text_or_empty())


def _train_epoch(examples: DataFrame, ftrl: Ftrl, state: np.ndarray) -> np.ndarray:
    """Run one epoch and average the states. The driver collects a bounded number of fixed-size worker states."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Batches) -> Iterator[Columns]:
        local_state = state_bc.value.astype(np.float64)
        has_examples = False
        for batch, texts in iter_text_slices(batches):
            ftrl.learn(*local_state, texts, batch["quality"].to_numpy())
            has_examples = True
        if has_examples:
            yield [[local_state.astype(np.float32).tobytes()]]

    rows = map_batches(examples, train_partition, "state binary").collect()
    state_bc.unpersist()
    worker_states = [
        np.frombuffer(row.state, np.float32).reshape(state.shape) for row in rows
    ]
    return np.mean(worker_states, axis=0) if worker_states else state
