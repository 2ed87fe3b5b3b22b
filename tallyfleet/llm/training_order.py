"""Write a corpus as token ids in training order.

Documents, each followed by an end token, are concatenated in doc_id order and split into fixed-length sequences.
A keyed Feistel permutation assigns each sequence a slot, and each range of slots is written as one fixed-stride
binary shard. A trainer reads the shards sequentially and can resume at any slot with a single seek.

    OUT/_started/              an empty marker file named after the run's fingerprint, which a retry must match
    OUT/shard-000000.bin ...   little-endian token ids without a header
    OUT/index/                 Parquet, one row per sequence
    OUT/layout.json            written last, marking the output as complete
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.arrays import Ragged, ragged_arange, lengths_to_offsets
from tallyfleet.llm.documents import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    select_texts,
)
from tallyfleet.llm.feistel import FeistelPermutation
from tallyfleet.llm.token_cache import cached_tokenizer
from tallyfleet.llm.totals import running_total
from tallyfleet.session import setting, get_shuffle_partitions
from tallyfleet.sources.folders import materialize, new_scratch_path, scratch_scope

# Tokenisation dominates this job's runtime, and merges for rare words run faster on larger slices.
_SLICE_BYTES = 2**22

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_INDEX_SCHEMA = "slot long, sequence_no long, shard int, byte_offset long, n_tokens int, crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class CorpusLayout:
    """Metadata needed to read a sharded corpus."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def permutation(self) -> FeistelPermutation:
        """Return the permutation that maps sequence numbers in the token stream to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[int, int]:
        """Return a slot's shard number and its byte offset within that shard."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return shard, index_in_shard * self.stride


def write_training_order(
    docs: DataFrame,
    out_dir: str,
    tokenizer_path: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    n_waves: int = 2,
) -> DataFrame:
    """Write the shards to `out_dir`, a URI or absolute path shared by all executors, and return the index.

    The index has one row per sequence: slot, sequence_no, shard, byte_offset, n_tokens, the crc32 of its bytes and
    its doc_ids in order. The last sequence of the stream is padded with `end_id`; n_tokens excludes the padding.

    Output is deterministic for the same documents and parameters. Null or empty texts contribute only an end token,
    long texts span sequences, duplicate rows are preserved, null ids sort first, and empty input produces no shards.
    An interrupted run can be retried in the same directory. Raises ValueError if the output is already complete or
    was started with different documents or a different layout.

    `docs` is read and tokenised once, into a compressed temporary table. Each token id is then shuffled once.
    Shards are written in up to `n_waves` passes, each of which rescans the table but needs shuffle disk space only
    for its own shards.
    """
    if min(sequence_length, sequences_per_shard, n_waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    fs, base_path = FileSystem.from_uri(out_dir)
    if fs.get_file_info(f"{base_path}/layout.json").type != FileType.NotFound:
        raise ValueError(f"{out_dir} already holds a corpus")
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    id_type = (
        "<u2"
        if max(end_id, cached_tokenizer(tokenizer_bytes).greatest_id) < 2**16
        else "<u4"
    )

    with scratch_scope(spark):
        tokens_df = _materialize_token_ids(docs, tokenizer_bytes, end_id, id_type)
        offsets_dir = new_scratch_path(spark)
        layout = CorpusLayout(
            _write_start_offsets(tokens_df, offsets_dir),
            sequence_length,
            sequences_per_shard,
            id_type,
            end_id,
            key,
        )
        _claim_output_dir(fs, base_path, layout, tokens_df)
        shards = range(max(layout.n_shards, 1))
        wave_size = -(-len(shards) // n_waves)
        index_dfs = [
            _write_wave(
                tokens_df, offsets_dir, out_dir, layout, shards[start:][:wave_size]
            )
            for start in shards[::wave_size]
        ]
        if fs.get_file_info(f"{base_path}/index/_SUCCESS").type == FileType.NotFound:
            reduce(DataFrame.unionByName, index_dfs).write.mode("append").parquet(
                f"{out_dir}/index"
            )
    with fs.open_output_stream(f"{base_path}/layout.json") as out:
        out.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{out_dir}/index")


def read_layout(out_dir: str) -> CorpusLayout:
    """Read the layout of a completed corpus."""
    fs, base_path = FileSystem.from_uri(out_dir)
    with fs.open_input_stream(f"{base_path}/layout.json") as source:
        return CorpusLayout(**json.loads(source.read()))


def read_sequences(out_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Intended for trainers; needs no Spark session."""
    layout, (fs, base_path) = read_layout(out_dir), FileSystem.from_uri(out_dir)
    slots = range(first_slot, layout.n_sequences)
    for shard, locations in groupby(map(layout.locate, slots), itemgetter(0)):
        with fs.open_input_file(_shard_path(base_path, shard)) as source:
            for _, byte_offset in locations:
                yield np.frombuffer(
                    source.read_at(layout.stride, byte_offset), layout.id_type
                )


def _claim_output_dir(
    fs: FileSystem, base_path: str, layout: CorpusLayout, tokens_df: DataFrame
) -> None:
    """Check and record a fingerprint of the layout and documents, so output from incompatible runs is never mixed."""
    (content_hash,) = tokens_df.agg(
        F.sum(F.xxhash64("doc_id", "text_hash").cast("decimal(28, 0)"))
    ).first()
    marker_dir = f"{base_path}/_started"
    fingerprint = hashlib.sha256(
        f"{json.dumps(asdict(layout))} {content_hash}".encode()
    ).hexdigest()
    fs.create_dir(marker_dir)
    if any(
        marker.base_name != fingerprint
        for marker in fs.get_file_info(FileSelector(marker_dir))
    ):
        raise ValueError(f"{base_path} was begun with other documents or parameters")
    fs.open_output_stream(f"{marker_dir}/{fingerprint}").close()


def _shard_path(base_path: str, shard: int) -> str:
    return f"{base_path}/shard-{shard:06d}.bin"


def _materialize_token_ids(
    docs: DataFrame, tokenizer_bytes: bytes, end_id: int, id_type: str
) -> DataFrame:
    """Materialise each document's token `ids` and token count, with its partition id (`part`) and a unique `row_no`."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes)

    def tokenize_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        token_ids = cached_tokenizer(broadcast_tokenizer.value).encode(texts, end_id)
        packed_ids = Ragged(
            token_ids.values.astype(id_type), token_ids.offsets
        ).to_binary()
        return batch["doc_id"], batch["text_hash"], token_ids.lengths(), packed_ids

    texts_df = select_texts(docs, repair=True).withColumn(
        "text_hash", F.xxhash64("text")
    )
    tokens_df = map_texts(
        texts_df,
        tokenize_batch,
        "doc_id long, text_hash long, n_tokens long, ids binary",
        _SLICE_BYTES,
    )
    numbered_df = tokens_df.withColumns(
        {"part": F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
    )
    return materialize(numbered_df, compression="zstd")


def _write_start_offsets(tokens_df: DataFrame, offsets_dir: str) -> int:
    """Write each document's start offset in the stream, partitioned by `part`, and return the total token count."""
    sort_keys = ["doc_id", "text_hash", "row_no"]
    offsets_df, n_tokens = running_total(
        tokens_df.drop("ids"), sort_keys, F.col("n_tokens"), "start"
    )
    offsets_df.select("part", "row_no", "start").repartition("part").write.partitionBy(
        "part"
    ).parquet(offsets_dir)
    return n_tokens


class _StartOffsetLookup:
    """Task-local lookup of document start offsets. Avoids a join that would shuffle all token ids a second time."""

    def __init__(self, offsets_dir: str):
        self._files, self._folder = FileSystem.from_uri(offsets_dir)
        self._of_part = lru_cache(maxsize=1)(self._read)

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the start offset of each row in the batch."""
        partition_ids = batch["part"].to_numpy()
        batch_row_nos = batch["row_no"].to_numpy()
        batch_starts = np.empty(len(batch), np.int64)
        for partition_id in batch["part"].unique().to_pylist():
            (row_nos, starts), in_partition = (
                self._of_part(partition_id),
                partition_ids == partition_id,
            )
            batch_starts[in_partition] = starts[
                np.searchsorted(row_nos, batch_row_nos[in_partition])
            ]
        return batch_starts

    def _read(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        table = pq.read_table(
            f"{self._folder}/part={partition_id}",
            filesystem=self._files,
            use_threads=False,
        )
        table = table.sort_by("row_no")
        return table["row_no"].to_numpy(), table["start"].to_numpy()


def _write_wave(
    tokens_df: DataFrame,
    offsets_dir: str,
    out_dir: str,
    layout: CorpusLayout,
    shards: range,
) -> DataFrame:
    """Write `shards` in slot order and return their index. Each shuffle partition holds a range of whole shards."""
    n_partitions = min(len(shards), get_shuffle_partitions(tokens_df))
    partition_expr = f"int((slot div {layout.sequences_per_shard} - {shards.start}) * {n_partitions} div {len(shards)})"

    def iter_fragments(batches: Batches) -> Iterator[Columns]:
        offset_lookup = _StartOffsetLookup(offsets_dir)
        for batch in batches:
            token_ids = Ragged.of_bytes(batch["ids"]).view(layout.id_type)
            yield _split_into_fragments(
                batch["doc_id"], token_ids, offset_lookup.of(batch), layout, shards
            )

    sorted_df = (
        map_batches(
            tokens_df,
            iter_fragments,
            "slot long, position int, doc_id long, ids binary",
        )
        .repartitionById(n_partitions, F.expr(partition_expr))
        .sortWithinPartitions("slot", "position")
    )
    with setting(tokens_df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(
            map_batches(
                sorted_df,
                lambda batches: _write_shards(batches, out_dir, layout),
                _INDEX_SCHEMA,
            )
        )


def _iter_tuples(
    table: pa.RecordBatch | pa.Table, *column_names: str
) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in column_names))


def _split_into_fragments(
    doc_ids: pa.Array,
    token_ids: Ragged,
    starts: np.ndarray,
    layout: CorpusLayout,
    shards: range,
) -> Columns:
    """Split documents at sequence boundaries and return (slot, position, doc_id, ids) for the fragments in `shards`."""
    sequence_length = layout.sequence_length
    ends = starts + token_ids.lengths()
    fragment_counts = (ends - 1) // sequence_length - starts // sequence_length + 1
    rows = np.repeat(np.arange(len(starts)), fragment_counts)
    sequence_nos = starts[rows] // sequence_length + ragged_arange(fragment_counts)
    fragment_starts = np.maximum(starts[rows], sequence_nos * sequence_length)
    fragment_ends = np.minimum(ends[rows], (sequence_nos + 1) * sequence_length)
    fragments = Ragged(
        token_ids.values, lengths_to_offsets(fragment_ends - fragment_starts)
    )
    slots = layout.permutation().forward(sequence_nos)
    shard_ids = slots // layout.sequences_per_shard
    selected = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    return (
        slots[selected],
        fragment_starts[selected] % sequence_length,
        doc_ids.take(rows[selected]),
        fragments.to_binary().take(selected),
    )


def _write_shards(
    batches: Batches, out_dir: str, layout: CorpusLayout
) -> Iterator[Columns]:
    """Stream sorted fragments to their shard files and yield batches of index rows.

    Each shard is written to a temporary file and renamed when complete. Task retries are idempotent because every
    attempt writes the same bytes.
    """
    fs, base_path = FileSystem.from_uri(out_dir)
    padding = np.full(layout.sequence_length, layout.end_id, layout.id_type)
    fragments = (
        fragment
        for batch in batches
        for fragment in _iter_tuples(batch, "slot", "doc_id", "ids")
    )

    def write_sequences() -> Iterator[tuple]:
        for shard, shard_fragments in groupby(
            fragments, lambda fragment: layout.locate(fragment[0])[0]
        ):
            temp_path = f"{base_path}/.unfinished-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=2**20) as out:
                for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                    _, doc_ids, chunks = zip(*slot_fragments)
                    n_tokens = sum(map(len, chunks)) // padding.itemsize
                    sequence = b"".join([*chunks, padding[n_tokens:]])
                    out.write(sequence)
                    yield slot, *layout.locate(slot), n_tokens, zlib.crc32(
                        sequence
                    ), doc_ids
            fs.move(temp_path, _shard_path(base_path, shard))

    for index_rows in batched(write_sequences(), 4096):
        slots, *other_columns = map(list, zip(*index_rows))
        yield slots, layout.permutation().inverse(np.array(slots)), *other_columns
