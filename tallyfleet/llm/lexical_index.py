"""Inverted index stratified by document length, for BM25 ranking with integer arithmetic.

BM25 scores a posting from its term frequency and a document length normaliser m. Documents with the same m form a
stratum, and within a stratum each term's postings are grouped into runs by descending term frequency. All postings in
a run share one impact score, so the first run gives an upper bound on the term's contribution in that stratum.

The index is sharded by document, and each shard is built by the task that reads its texts. Building the shards needs
no shuffle, and row size does not grow with the corpus, even for very frequent terms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged, lengths_to_offsets
from tallyfleet.llm.documents import Columns, map_texts, select_texts
from tallyfleet.sources.folders import new_scratch_path

SHARD_BYTES = 2**23

_IS_TERM_BYTE = bytes(
    char.isalnum() or not char.isascii() for char in map(int.to_bytes, range(256))
)
_SEPARATORS = bytes(byte for byte in range(256) if not _IS_TERM_BYTE[byte])

# A shard has one row per term, plus one row with a null term that holds the doc_ids array its postings index into.
_SHARD_SCHEMA = """
    shard long, term binary, df long,
    strata array<struct<m long, runs array<struct<tf int, postings array<int>>>>>, doc_ids array<long>
"""
_SUMMARY_SCHEMA = "n_documents long, n_terms long, k1_tenths long, b_percent long"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring for `n_documents` non-empty documents with `n_terms` terms in total. Defaults: k1=1.2, b=0.25."""

    n_documents: int
    n_terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def normaliser(self, length: int) -> int:
        """Return the length normaliser m for a document with `length` terms; 100 at the average length."""
        return (
            100
            - self.b_percent
            + self.b_percent * length * self.n_documents // max(self.n_terms, 1)
        )

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalised term frequency component of the score, in millionths."""
        tf = tf.astype(np.int64)
        return 10**9 * tf // (1000 * tf + self.k1_tenths * m)

    def weight(self, doc_freq: Column) -> Column:
        """Return the IDF weight of a term that occurs in `doc_freq` documents, in thousandths."""
        return F.floor(
            1000 * F.log(F.lit(2.0 * self.n_documents + 2) / (2 * doc_freq + 1))
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted index, consisting of its BM25 parameters and shard rows."""

    formula: Bm25
    shards: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load the index that `build_index` wrote to `path`."""
        bm25 = Bm25(
            *spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )
        return cls(bm25, spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"))


def extract_terms(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the term count of each text.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
    """
    starts, ends = _term_boundaries(texts)
    packed = np.frombuffer(
        texts.values.tobytes().translate(None, _SEPARATORS).lower(), np.uint8
    )
    return Ragged(packed, lengths_to_offsets(ends - starts)).to_binary(), np.diff(
        np.searchsorted(starts, texts.offsets)
    )


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES, **params
) -> LexicalIndex:
    """Index all terms of all documents and write to a new directory. `params` may set k1_tenths and b_percent.

    Every row is treated as a document, including duplicates and rows with a null id. Documents without terms, such as
    null texts, are excluded from corpus statistics and never match. A text larger than `shard_bytes` gets its own
    shard. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(docs.sparkSession)

    def compute_stats(_: pa.RecordBatch, texts: Ragged) -> Columns:
        lengths = np.diff(np.searchsorted(_term_boundaries(texts)[0], texts.offsets))
        return [np.count_nonzero(lengths)], [lengths.sum()]

    stats = map_texts(
        select_texts(docs).select("text"),
        compute_stats,
        "n_documents long, n_terms long",
    )
    bm25 = Bm25(*(total or 0 for total in stats.groupBy().sum().first()), **params)
    numbered = select_texts(docs).withColumn("row_no", F.monotonically_increasing_id())
    shards = map_texts(
        numbered,
        lambda batch, texts: _build_shard(batch, texts, bm25),
        _SHARD_SCHEMA,
        shard_bytes,
    )
    shards.write.parquet(f"{path}/shards", compression="zstd")
    summary = [
        F.lit(value).cast("long").alias(name) for name, value in vars(bm25).items()
    ]
    spark.range(1, numPartitions=1).select(summary).write.parquet(f"{path}/summary")
    return LexicalIndex.open(spark, path)


def _term_boundaries(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    in_term = np.frombuffer(
        b"\0" + texts.values.tobytes().translate(_IS_TERM_BYTE) + b"\0", bool
    )
    before, after = in_term[:-1], in_term[1:]
    is_boundary = before != after
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def _build_shard(batch: pa.RecordBatch, texts: Ragged, bm25: Bm25) -> Columns:
    """Build the rows of one shard, using the row number of its first document as the shard id."""
    terms, lengths = extract_terms(texts)
    encoded = terms.dictionary_encode()
    doc_idx = np.repeat(np.arange(len(lengths)), lengths)
    pairs, tfs = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | doc_idx, return_counts=True
    )
    term_ids, doc_idx = np.divmod(pairs, 2**32)
    norms = np.array(
        [bm25.normaliser(length) for length in lengths.tolist()], np.int64
    )[doc_idx]
    order = np.lexsort((-tfs, norms, term_ids))
    term_ids = term_ids[order]
    norms = norms[order]
    tfs = tfs[order]
    doc_idx = doc_idx[order]

    new_term = np.diff(term_ids, prepend=-1) != 0
    new_stratum = new_term | (np.diff(norms, prepend=-1) != 0)
    new_run = new_stratum | (np.diff(tfs, prepend=-1) != 0)
    postings = _split_into_lists(pa.array(doc_idx, pa.int32()), new_run)
    runs = pa.StructArray.from_arrays(
        [pa.array(tfs[new_run], pa.int32()), postings], ["tf", "postings"]
    )
    strata = pa.StructArray.from_arrays(
        [pa.array(norms[new_stratum]), _split_into_lists(runs, new_stratum[new_run])],
        ["m", "runs"],
    )
    term_cols = {
        "term": encoded.dictionary,
        "df": np.bincount(term_ids),
        "strata": _split_into_lists(strata, new_term[new_stratum]),
    }
    doc_id_cols = {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
    }
    table = pa.concat_tables(
        [pa.table(term_cols), pa.table(doc_id_cols)], promote_options="default"
    )
    return np.full(len(table), batch["row_no"][0].as_py()), *(
        column.combine_chunks() for column in table.columns
    )


def _split_into_lists(values: pa.Array, is_first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_first), len(values)).astype(np.int32), values
    )
