"""Byte-level BPE encoding and decoding using a rank file with one Base64-encoded token and its rank per line."""

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfleet.llm.arrays import Ragged, lengths_to_offsets
from tallyfleet.llm.documents import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    select_texts,
)
from tallyfleet.llm.merging import ID_TYPE, PairMerger, PieceCache, encode_by_pieces
from tallyfleet.llm.pretokenize import find_piece_starts


def encode_documents(
    docs_df: DataFrame, ranks_path: str, offsets: bool = True, decode: bool = False
) -> DataFrame:
    """Tokenise each input row into doc_id and `ids`, packed as little-endian uint32 values. Does not shuffle.

    With `offsets`, add a `token_ends` array holding each token's end byte offset in the UTF-8 text, so that any token
    range can be mapped back to its source. With `decode`, add a `decoded` column holding the bytes the ids decode to.
    There are no special tokens. Null or empty text produces no ids, long text is not truncated, and duplicate rows
    and null doc_ids pass through. Empty input produces an empty result.
    """
    ranks_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        codec = _get_codec(ranks_broadcast.value)
        ids = codec.encode(texts)
        columns = [batch["doc_id"], ids.to_binary()]
        if offsets:
            columns.append(codec.token_ends(ids).to_lists())
        if decode:
            columns.append(codec.decode(ids).to_binary())
        return columns

    schema = (
        "doc_id long, ids binary"
        + ", token_ends array<int>" * offsets
        + ", decoded binary" * decode
    )
    return map_texts(select_texts(docs_df, repair=True), encode_batch, schema)


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode packed `ids` into doc_id and `decoded` bytes. Null `ids` count as empty; an unknown id raises an error."""
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def decode_batches(batches: Batches):
        for batch in batches:
            ids = Ragged.of_bytes(batch["ids"]).view(ID_TYPE)
            yield batch["doc_id"], _get_codec(ranks_broadcast.value).decode(
                ids
            ).to_binary()

    ids_df = encoded_df.selectExpr("CAST(doc_id AS long)", "coalesce(ids, X'') AS ids")
    return map_batches(ids_df, decode_batches, "doc_id long, decoded binary")


class BytePairCodec:
    """Vectorised BPE encoder and decoder. A token's rank is its id."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must be the numbers from 0, without gaps")
        self.greatest_id = len(ranks) - 1
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self._token_lengths = Ragged.of_bytes(self._tokens).lengths()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], ID_TYPE
        )
        pair_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merger = PairMerger(pair_ranks, merged_ids=range(len(ranks)))
        self._cache = PieceCache(self._merge)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text into token ids."""
        return encode_by_pieces(texts, find_piece_starts(texts), self._cache.encode)

    def encode_uncached(self, texts: Ragged) -> Ragged:
        """Encode without the piece cache, for callers that do their own caching."""
        return encode_by_pieces(texts, find_piece_starts(texts), self._merge)

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids into bytes."""
        tokens = Ragged.of_bytes(self._tokens.take(ids.values))
        return Ragged(tokens.values, tokens.offsets[ids.offsets])

    def token_ends(self, ids: Ragged) -> Ragged:
        """Return the end byte offset of each token within its text."""
        ends = lengths_to_offsets(self._token_lengths[ids.values])
        return Ragged(
            ends[1:] - np.repeat(ends[ids.offsets[:-1]], ids.lengths()), ids.offsets
        )

    def _merge(self, pieces: Ragged) -> Ragged:
        """Apply BPE merges to each piece and return its token ids. Pieces already in the vocabulary skip merging."""
        vocab_ids = (
            pc.index_in(pieces.to_binary(), self._tokens).fill_null(-1).to_numpy()
        )
        symbols = self._byte_ids.take(pieces.values)
        starts = pieces.offsets[:-1]
        symbols[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        return self._merger.merge(
            symbols, starts, np.where(vocab_ids >= 0, 1, pieces.lengths())
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> BytePairCodec:
    """Return the worker's cached codec, so that its piece cache is reused across tasks."""
    return BytePairCodec(rank_file)
