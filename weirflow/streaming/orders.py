"""Current state of each store order, built from change events that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from weirflow.frames import cached
from weirflow.operators.validation import bad_rows, good_rows, validate
from weirflow.sinks.keyed_table import KeyedTable
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.sources.captured import open_captured_log
from weirflow.sources.log import TopicLog
from weirflow.streaming.control import Batch, for_each_batch
from weirflow.streaming.monitor import Monitor
from weirflow.topics import PLAY_TOPIC, PLAY_TRANSACTIONS, QUARANTINE

ORDER_SCHEMA = (
    "order_id string, bundle_id string, order_state string, changed_at timestamp, quantity int, "
    "price float, notices bigint, partition_no int, msg_offset bigint"
)


class OrderBook(Monitor):
    """Upserts each order's latest change and quarantines invalid records.

    The latest change has the greatest changed_at; ties go to the highest partition and offset.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._tables = ParquetWarehouse(spark, f"{self.folder}/tables")
        self._orders = KeyedTable(
            spark, f"{self.folder}/orders", ORDER_SCHEMA, _get_latest_changes
        )

    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        self._tables.reconcile(QUARANTINE)
        validated = validate(
            log.stream(PLAY_TOPIC), PLAY_TRANSACTIONS.narrowed("price")
        )
        return for_each_batch(validated, self._upsert, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row per order, with the number of notifications received in `notices`."""
        return self._orders.read().drop("partition_no", "msg_offset")

    def quarantined(self) -> DataFrame:
        return self._tables.read(QUARANTINE.name)

    def _upsert(self, batch: Batch) -> None:
        with cached(batch.rows) as validated:
            changes = good_rows(
                validated, "partition_no", "msg_offset", lit(1).alias("notices")
            )
            self._orders.upsert(changes, batch.number)
            self._tables.append(QUARANTINE.name, bad_rows(validated), batch.load_id)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    sort_columns = ["changed_at", "partition_no", "msg_offset"]
    latest = F.max(
        struct(*sort_columns, "bundle_id", "order_state", "quantity", "price")
    )
    return (
        changes.groupBy("order_id")
        .agg(latest.alias("latest"), F.sum("notices").alias("notices"))
        .select("order_id", "latest.*", "notices")
    )


def upsert_order_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain one current row per store order by upserting its stream of state changes."""
    return OrderBook(spark, folder).catch_up(open_captured_log(spark, data_dir))
