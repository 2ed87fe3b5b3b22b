"""What the operators share about documents: their identity, running Python over their texts, and filtering them."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfleet.llm.arrays import Ragged
from tallyfleet.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence | np.ndarray | pa.Array]

ROW_KEY_TYPE = "struct<doc_id long, text_hash long>"

# The vectorised code needs some tens of bytes of working memory for each byte of text.
SLICE_BYTES = 2**21


def text_or_empty() -> Column:
    """The text of a document, with null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, repair: bool = False) -> DataFrame:
    """Only doc_id and text. With `repair`, bytes that are not UTF-8 become the replacement character."""
    text = F.make_valid_utf8(text_or_empty()) if repair else text_or_empty()
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def row_key() -> Column:
    """Identifies a document even where doc_id is null or used for several texts. Repeated rows share their key."""
    # With the very type that it has once stored, a join on it needs no cast, and so no second shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(ROW_KEY_TYPE)


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of `docs`, with all its columns, for each `row_key` in `keys`. The texts are shuffled once."""
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    repeats = Window.partitionBy("row_key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    once = keyed.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
    return once.join(
        keys.select("row_key").hint("merge"), "row_key", "left_semi"
    ).select("row.*")


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns, which are converted to the types of `schema`."""
    add_package_to_worker_path(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused, and would otherwise sit on the memory of their largest batch.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch, Ragged], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work` to each slice of the rows and the bytes of its texts."""
    return map_batches(
        rows,
        lambda batches: (work(*part) for part in iter_text_slices(batches, size)),
        schema,
    )


def iter_text_slices(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Cut batches into runs of rows with at most `size` bytes of text. A longer text is a slice of its own."""
    for batch in batches:
        offsets = Ragged.of_bytes(batch["text"]).offsets
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            part = batch.slice(start, end - start)
            yield part, Ragged.of_bytes(part["text"])
            start = end
