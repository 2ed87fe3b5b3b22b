"""Exact ranked search of many queries in a length-stratified index.

In each shard, a query first bounds the score of every stratum. It visits the strata from the highest bound down, and
stops at the first that cannot reach its k-th best score so far. A task carries those scores from shard to shard.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged, lengths_to_offsets
from tallyfleet.llm.documents import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    text_or_empty,
)
from tallyfleet.llm.lexical_index import Bm25, LexicalIndex, extract_terms
from tallyfleet.llm.totals import running_total
from tallyfleet.operators.joins import get_salt_count, shuffle_join
from tallyfleet.sources.folders import materialize

BLOCK_BYTES = 2**21

# What a query weighs in its block besides its text, for each result that it asks for.
_BYTES_PER_RESULT = 8

# A task scores about this many postings at a time.
_POSTINGS_PER_BATCH = 2**20


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The k best documents with a positive score for each query (item_id, text): item_id, rank, doc_id and score.

    Equal scores rank by ascending doc_id, null last. A term counts as often as the query has it. A query without
    known terms, such as a null text, has no rows, and neither has any in an empty index. Repeated queries are answered
    once; two texts of one id, or of a null id, each get their own ranks.

    Queries are broadcast in blocks of `block_bytes`, or of one longer text. A block reads the index once for the
    document frequencies and once for the postings, and shuffles only the postings of its own terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct = materialize(
        queries.select("item_id", text_or_empty().alias("text")).distinct()
    )
    least_weight = k * _BYTES_PER_RESULT
    weight = F.octet_length("text").cast("long") + least_weight
    placed, total = running_total(distinct, ["item_id", "text"], weight, "place")
    numbered = placed.withColumns(
        {
            "block": F.expr(f"place div {block_bytes}"),
            "query": F.expr(f"place % {block_bytes} div {least_weight}"),
        }
    )
    leaders = partial(TopKResults, block_bytes // least_weight + 1, k)
    found = [
        _search_block(
            index, numbered.filter(F.col("block") == block), leaders, k
        ).withColumn("block", F.lit(block))
        for block in range(total // block_bytes + 1)
    ]
    named = shuffle_join(reduce(DataFrame.union, found), numbered, ["block", "query"])
    return named.select("item_id", "rank", "doc_id", "score")


def _search_block(
    index: LexicalIndex, queries: DataFrame, new_leaders: partial, k: int
) -> DataFrame:
    formula = index.formula

    def split(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        terms, lengths = extract_terms(texts)
        return np.repeat(batch["query"].to_numpy(), lengths), terms

    def search_shards(batches: Batches) -> Iterator[Columns]:
        leaders = new_leaders()
        for rows in _group_by_shard(batches):
            Shard(rows, formula).offer_to(leaders)
        yield leaders.columns()

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return rows.withColumn("rank", F.row_number().over(in_order)).filter(
            F.col("rank") <= k
        )

    asked = materialize(
        map_texts(queries, split, "query long, term binary")
        .groupBy("query", "term")
        .count()
    )
    counted = (
        index.shards.join(F.broadcast(asked), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    weighted = counted.join(F.broadcast(asked), "term").withColumn(
        "weight", formula.weight(F.col("df"))
    )
    asker = F.struct("query", (F.col("weight") * F.col("count")).alias("weight"))
    askers = (
        weighted.filter("weight > 0")
        .groupBy("term")
        .agg(F.collect_list(asker).alias("askers"))
    )
    shards = index.shards.join(F.broadcast(askers), "term", "left").filter(
        "askers IS NOT NULL OR term IS NULL"
    )
    in_turn = shards.drop("term").repartition("shard").sortWithinPartitions("shard")
    found = map_batches(in_turn, search_shards, "query long, score long, doc_id long")
    in_lanes = best(
        found.withColumn(
            "lane", F.pmod(F.hash("doc_id"), F.lit(get_salt_count(found)))
        ),
        "query",
        "lane",
    )
    return materialize(best(in_lanes, "query"))


def _group_by_shard(batches: Batches) -> Iterator[pa.Table]:
    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            borders = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(borders)
            )

    for _, of_shard in groupby(pieces(), lambda piece: piece["shard"][0].as_py()):
        yield pa.Table.from_batches(list(of_shard))


class TopKResults:
    """The k best documents so far of each numbered query, as ascending rows of (-score, id is null, doc_id)."""

    def __init__(self, n_queries: int, k: int):
        self._best = np.zeros((n_queries, k, 3), np.int64)
        self._k = k

    def cutoffs(self, queries: np.ndarray) -> np.ndarray:
        """The least score with which a document may still enter. One that ties can win by its id."""
        return np.maximum(-self._best[queries, -1, 0], 1)

    def admit(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        names: np.ndarray,
    ) -> None:
        """Enter documents, each with its query's place in `queries`, its score and its (id is null, doc_id)."""
        rows = np.concatenate([np.repeat(np.arange(len(queries)), self._k), rows])
        entries = np.concatenate(
            [self._best[queries].reshape(-1, 3), np.column_stack([-scores, names])]
        )
        order = np.lexsort((*entries.T[::-1], rows))
        firsts = np.searchsorted(rows[order], np.arange(len(queries)))
        self._best[queries] = entries[order[firsts[:, None] + np.arange(self._k)]]

    def columns(self) -> Columns:
        """The query, score and doc_id of all leaders."""
        queries, places = np.nonzero(self._best[:, :, 0])
        negated, is_null, doc_ids = self._best[queries, places].T
        return queries, -negated, pa.array(doc_ids, mask=is_null == 1)


class Shard:
    """The rows of one shard for the terms that are asked for, each with its `askers`: a query and the term's weight.

    A list is the postings of one term in one stratum. `n_visits` counts the strata that queries have scored.
    """

    def __init__(self, rows: pa.Table, formula: Bm25):
        self._lists_of_term, lists = _flatten_lists(rows["strata"].combine_chunks())
        self._runs_of_list, runs = _flatten_lists(lists.field("runs"))
        self._postings_of_run = Ragged.of_lists(runs.field("postings"))
        ms = lists.field("m").to_numpy()
        self.strata, self._stratum_of_list = np.unique(ms, return_inverse=True)
        self._impact_of_run = formula.impacts(
            runs.field("tf").to_numpy(), ms[self._runs_of_list.owners()]
        )

        doc_ids = rows["doc_ids"].combine_chunks().flatten()
        self._names = np.column_stack([pc.is_null(doc_ids), doc_ids.fill_null(0)])
        askers_of_term, askers = _flatten_lists(rows["askers"].combine_chunks())
        self._terms = askers_of_term.owners()
        self._weights = askers.field("weight").to_numpy()
        self._queries, self._costs = (
            askers.field("query").to_numpy(),
            rows["df"].fill_null(0).to_numpy()[self._terms],
        )
        self.n_visits = 0

    def offer_to(self, leaders: TopKResults) -> None:
        """Enter the documents that are among the best so far, for as many queries at a time as memory allows."""
        queries, rows = np.unique(self._queries, return_inverse=True)
        groups = (
            np.cumsum(np.bincount(rows, self._costs) + len(self._names))
            // _POSTINGS_PER_BATCH
        )
        for first, end in pairwise(
            np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        ):
            askers = np.flatnonzero((first <= rows) & (rows < end))
            self._visit(queries[first:end], rows[askers] - first, askers, leaders)

    def _visit(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        askers: np.ndarray,
        leaders: TopKResults,
    ) -> None:
        """Let each query visit its best stratum, then its next two, its next four, and so on while any can count."""
        wanted = _rows(self._lists_of_term, self._terms[askers])
        lists = wanted.values
        rows = rows[wanted.owners()]
        weights = self._weights[askers][wanted.owners()]
        cells = rows * len(self.strata) + self._stratum_of_list[lists]
        bounds = np.zeros((len(queries), len(self.strata)), np.int64)
        np.add.at(
            bounds.ravel(),
            cells,
            weights * self._impact_of_run[self._runs_of_list.offsets[lists]],
        )
        waves = np.log2(np.argsort(np.argsort(-bounds)) + 1).astype(int)
        for wave in range(waves.max() + 1):
            cutoffs = leaders.cutoffs(queries)[:, None]
            due = (waves == wave) & (bounds >= cutoffs)
            if not due.any():
                return
            self.n_visits += np.count_nonzero(due)
            chosen = np.flatnonzero(due.ravel()[cells])
            scores = self._scores(
                len(queries), rows[chosen], lists[chosen], weights[chosen]
            )
            entering, documents = np.nonzero(scores >= cutoffs)
            leaders.admit(
                queries, entering, scores[entering, documents], self._names[documents]
            )

    def _scores(
        self, n_queries: int, rows: np.ndarray, lists: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """The score of each query and document from these lists. A run's gain is computed once for all its postings."""
        runs = _rows(self._runs_of_list, lists)
        gains = weights[runs.owners()] * self._impact_of_run[runs.values]
        postings = _rows(self._postings_of_run, runs.values)
        cells = (
            np.repeat(rows[runs.owners()] * len(self._names), postings.lengths())
            + postings.values
        )
        scores = np.zeros((n_queries, len(self._names)), np.int64)
        np.add.at(scores.ravel(), cells, np.repeat(gains, postings.lengths()))
        return scores


def _flatten_lists(lists: pa.Array) -> tuple[Ragged, pa.Array]:
    """The numbers of each list's elements, and the elements."""
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return Ragged(np.arange(offsets[-1]), offsets), lists.flatten()


def _rows(ragged: Ragged, numbers: np.ndarray) -> Ragged:
    starts = ragged.offsets[numbers]
    return Ragged.of_ranges(ragged.values, starts, ragged.offsets[numbers + 1] - starts)
