"""Base classes for streaming jobs, providing the file source, checkpointing and replay of recorded feeds."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorsieve.folders import Folder, new_scratch_path, staging_scope
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import TableSpec
from factorsieve.sources.table import Table

REPLAY_BATCHES = 3
_REPLAY_FILE_ROWS = 500_000
# Tables written on every micro-batch are compacted once a read would scan more write directories than this.
_MAX_WRITES = 32


class StreamJob(ABC):
    """Base class for jobs that stream one ``feed`` from an inbox of Parquet files arriving in ``seq`` order.

    ``data`` provides the static tables. The job's own tables and checkpoints are stored in ``folder``
    and nothing is kept in memory, so a new job on the same directory resumes where the last one stopped.
    """

    feed: TableSpec

    def __init__(self, data: MarketData, folder: str | None = None):
        self.data = data
        self.spark = data.spark
        self.folder = folder or new_scratch_path(data.spark, "stream")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the keys updated in each micro-batch."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent, as a failed batch is retried with the same label.

        An aggregation commits its state only when its output is fully consumed, which an inner join
        does not guarantee. Materialise an aggregated batch before joining it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, inbox_dir: str, **trigger) -> StreamingQuery:
        """Start the streaming query on ``inbox_dir``, with a trigger such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staging_scope():
                self.write_batch(batch_df, f"batch-{batch_id}")

        stream_df = (
            self.spark.readStream.schema(self.feed.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox_dir)
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{self.folder}/progress/{type(self).__name__}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox_dir: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(inbox_dir, availableNow=True).awaitTermination()

    def replay(self, feed_df: DataFrame, num_batches: int = REPLAY_BATCHES) -> None:
        """Replay a recorded feed in ``seq`` order, restarting the query between batches."""
        replay_dir = f"{self.folder}/replay/{type(self).__name__}"
        pending_folder = Folder(self.spark, f"{replay_dir}/waiting")
        inbox_dir = f"{replay_dir}/inbox"
        if not pending_folder.holds("_SUCCESS"):
            _split_by_seq(feed_df, num_batches, pending_folder.path)
        elif Folder(self.spark, inbox_dir).names():
            # An interrupted replay may have left an unprocessed batch in the inbox.
            self.catch_up(inbox_dir)

        for partition in filter(
            pending_folder.holds,
            [f"delivery={number}" for number in range(1, num_batches + 1)],
        ):
            Folder(self.spark, f"{pending_folder.path}/{partition}").move_into(
                inbox_dir
            )
            self.catch_up(inbox_dir)

    def run(self, inbox_dir: str | None = None) -> DataFrame:
        """Process new files in ``inbox_dir``, or replay the feed in ``data`` if omitted, and return the result."""
        if inbox_dir is None:
            self.replay(self.data.read(self.feed))
        else:
            self.catch_up(inbox_dir)
        return self.result()

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> Table:
        """Return the named table in the job's directory."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return Table(
            self.spark, f"{self.folder}/{name}", schema, key, max_writes=_MAX_WRITES
        )


class TableJob(StreamJob):
    """A streaming job with a single ``output`` table, defined by ``name``, ``key`` and ``columns``."""

    name: str
    key: tuple[str, ...]
    columns: str

    def __init__(self, data: MarketData, folder: str | None = None):
        super().__init__(data, folder)
        self.output = self.table(self.name, self.columns, self.key)

    def result(self) -> DataFrame:
        return self.output.read()


def _split_by_seq(feed_df: DataFrame, num_batches: int, path: str) -> None:
    """Write the rows unchanged, in one pass, to ``delivery=<number>`` partitions covering equal ``seq`` ranges."""
    min_seq, max_seq = feed_df.agg(
        zeroifnull(F.min("seq")), zeroifnull(F.max("seq"))
    ).first()
    lower_bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // num_batches for i in range(num_batches)
    ]
    batched_df = feed_df.withColumn(
        "delivery", sum((col("seq") >= bound).cast("int") for bound in lower_bounds)
    )
    batched_df.write.option("maxRecordsPerFile", _REPLAY_FILE_ROWS).partitionBy(
        "delivery"
    ).parquet(path)
