"""Built-in outputs and the dispatcher that fans deliveries out to all outputs.

An output is a function of (deliveries, folder, batch_id). Deliveries have message_id, agent_id, published_at,
body, measurement, record_count, output_name and that output's settings. Outputs must be idempotent, because a batch
may be replayed after a restart. A correction carries the message_id of the delivery it supersedes in `replaces`.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.envelopes import (
    pretty_print_body,
    parse_envelopes,
    to_documents,
)
from tallyfleet.operators.routing import destination
from tallyfleet.session import cached, run_concurrently
from tallyfleet.sources.stores import (
    append_points,
    document_store,
    envelope_queue,
    message_log,
    point_store,
)
from tallyfleet.sources.tables import COMPACTION_FAN_IN, AppendTable

Send = Callable[[DataFrame, str, int], object]

# Fallbacks: the directory for deliveries to unregistered outputs, and the destination for messages that have none.
UNREGISTERED = "unregistered"
UNADDRESSED = "unaddressed"

# How long a long-running stream waits before retrying a failed output.
RETRY_SECONDS = 30

_RECEIPT_SCHEMA = (
    "output_name STRING, measurement STRING, record_count INT, replaces BIGINT"
)
_FORWARDED_SCHEMA = "output_name STRING, replaces BIGINT"

_log = logging.getLogger(__name__)


def send_messages(deliveries: DataFrame, folder: str, batch_id: int) -> None:
    """Write pretty-printed JSON envelopes for the console and topic outputs, partitioned by destination."""
    messages = deliveries.select(
        pretty_print_body(F.col("body")).alias("body"),
        F.coalesce(destination(), F.lit(UNADDRESSED)).alias("destination"),
    )
    message_log(deliveries.sparkSession, folder).append(messages, batch_id)


def send_documents(deliveries: DataFrame, folder: str, batch_id: int) -> None:
    """Write one JSON document per record to the document store."""
    store = document_store(deliveries.sparkSession, folder)
    store.replace_messages(deliveries, batch_id)
    store.append(to_documents(parse_envelopes(deliveries)), batch_id)


def send_points(deliveries: DataFrame, folder: str, batch_id: int) -> None:
    """Write one point per field to the time-series store. Chart jobs can use `folder` as their data directory."""
    append_points(
        point_store(deliveries.sparkSession, f"{folder}/points"), deliveries, batch_id
    )


def forward(deliveries: DataFrame, folder: str, batch_id: int) -> None:
    """Queue the envelopes unchanged for a downstream job."""
    envelope_queue(deliveries.sparkSession, folder, _FORWARDED_SCHEMA).append(
        deliveries, batch_id
    )


def forward_by_name(deliveries: DataFrame, folder: str, batch_id: int) -> None:
    """Like `forward`, but for the deliveries of multiple outputs, partitioned by output_name."""
    output_queue_table(deliveries.sparkSession, folder).append(deliveries, batch_id)


def output_queue_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table written by `forward_by_name`, partitioned by output_name."""
    return envelope_queue(
        spark, folder, _FORWARDED_SCHEMA, partition_by=["output_name"]
    )


BUILT_IN_OUTPUTS: Mapping[str, Send] = {
    "console": send_messages,
    "topic": send_messages,
    "docstore": send_documents,
    "tsdb": send_points,
}


class DeliveryError(RuntimeError):
    """Raised when deliveries did not reach their output. They are quarantined and retried by the next run."""


class Dispatcher:
    """Sends batches to all outputs concurrently. A failed output's batch is quarantined without blocking the others."""

    def __init__(self, spark: SparkSession, out_dir: str, outputs: Mapping[str, Send]):
        self.spark, self.out_dir = spark, out_dir
        self.outputs = {**outputs, UNREGISTERED: forward_by_name}
        self.receipts = AppendTable(
            spark,
            f"{out_dir}/receipts",
            f"message_id BIGINT, agent_id BIGINT, {_RECEIPT_SCHEMA}",
            fan_in=COMPACTION_FAN_IN,
        )
        self.parked = {
            name: envelope_queue(
                spark,
                f"{out_dir}/quarantine/failed/{name}",
                f"{_RECEIPT_SCHEMA}, settings MAP<STRING, STRING>, error STRING",
            )
            for name in self.outputs
        }
        self.resent = {
            name: AppendTable(
                spark, f"{out_dir}/quarantine/resent/{name}", "message_id BIGINT"
            )
            for name in self.outputs
        }

    def dispatch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Deliver one batch, caching it so that it is computed only once for all outputs."""
        with cached(deliveries):
            send_tasks = [
                partial(self._send_or_park, name, deliveries, batch_id)
                for name in self.outputs
            ]
            run_concurrently(
                self.spark,
                *send_tasks,
                partial(self.receipts.append, deliveries, batch_id),
            )

    def resend(self) -> None:
        """Retry each output's quarantined batches, oldest first, stopping at that output's first failure."""
        for name in self.outputs:
            for batch_id in self._outstanding(name):
                if not self._send_or_park(
                    name,
                    self.parked[name].read_batches([batch_id]).drop("error"),
                    batch_id,
                ):
                    break

    def require_delivered(self) -> None:
        """Raise `DeliveryError` with the first error if any deliveries are still quarantined."""
        for name, failed_df in self._undelivered().items():
            if (
                first_failure := failed_df.select(
                    F.min_by("error", "message_id").alias("error")
                )
                .dropna()
                .first()
            ):
                raise DeliveryError(
                    f"deliveries to {name} are parked in {self.parked[name].path}: {first_failure.error}"
                )

    def delivered(self) -> DataFrame:
        """Return one receipt per message and output for successful deliveries."""
        receipts = self.receipts.read()
        for failed_df in self._undelivered().values():
            receipts = receipts.join(
                failed_df, ["message_id", "output_name"], "left_anti"
            )
        return receipts

    def _undelivered(self) -> dict[str, DataFrame]:
        return {
            name: self.parked[name].read_batches(ids)
            for name in self.outputs
            if (ids := self._outstanding(name))
        }

    def _outstanding(self, name: str) -> list[int]:
        return sorted(
            set(self.parked[name].batch_ids()) - set(self.resent[name].batch_ids())
        )

    def _send_or_park(self, name: str, deliveries: DataFrame, batch_id: int) -> bool:
        name_col = F.col("output_name")
        output_df = deliveries.filter(
            F.when(name_col.isin(*self.outputs), name_col).otherwise(UNREGISTERED)
            == name
        )
        try:
            # Stores assign IDs and compact in batch order, so a batch must not be written ahead of a quarantined one.
            if min(self._outstanding(name), default=batch_id) < batch_id:
                raise DeliveryError("an earlier batch is still parked")
            self.outputs[name](output_df, f"{self.out_dir}/outputs/{name}", batch_id)
        except Exception as error:
            _log.warning(
                "output %s failed on batch %d, which is parked: %s",
                name,
                batch_id,
                error,
            )
            self.parked[name].append(
                output_df.withColumn(
                    "error", F.lit(f"{type(error).__name__}: {error}")
                ),
                batch_id,
            )
            return False
        if batch_id in self._outstanding(name):
            self.resent[name].append(output_df, batch_id)
        return True
