"""Batches of topic messages that close when they are full or when their time is up.

The offsets of each topic partition are cut into runs of ``batch_size``, and each run
is a key of streaming state: a busy partition is spread over many tasks, and no key
ever holds more than one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StringType, StructType

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HELD = StructType().add("koffset", LongType()).add("dt", StringType()).add("line", StringType())


class FlushBatch(StatefulProcessor):
    """Holds the messages of one run of offsets until its last one is there or the first has waited long enough."""

    def __init__(self, batch_size: int, flush_seconds: float) -> None:
        self.batch_size, self.wait = batch_size, int(flush_seconds * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)

    def _complete(self, offsets: list[int]) -> bool:
        """Whether no message is missing from the first held one to the end of the run."""
        return len(offsets) >= self.batch_size - min(offsets) % self.batch_size

    def _close(self, messages: list[tuple]) -> Iterator[Row]:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.held.clear()
        for _, dt, line in sorted(messages, key=lambda m: m[0]):
            yield Row(dt=dt, value=line)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        came = [(r["koffset"], r["dt"], r["line"]) for r in rows]
        held = list(self.held.get())
        if self._complete([m[0] for m in held + came]):
            yield from self._close(held + came)
            return
        if not held:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.wait)
        self.held.appendList(came)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._close(list(self.held.get()))

    def close(self) -> None:
        pass


def closed_batches(lines: DataFrame, batch_size: int = 100, flush_seconds: float = 30) -> DataFrame:
    """``dt, value`` of streamed ``topic, kpartition, koffset, dt, line`` rows once their batch closes.

    A batch closes as soon as all messages of its run of offsets are there, and otherwise
    ``flush_seconds`` after its first one came; later messages of the run form another.
    """
    run = F.floor(F.col("koffset") / batch_size).alias("run")
    keyed = lines.select("topic", "kpartition", run, "koffset", F.col("dt").cast("string").alias("dt"), "line")
    return keyed.groupBy("topic", "kpartition", "run").transformWithState(
        FlushBatch(batch_size, flush_seconds), "dt string, value string", "append", "processingTime"
    )
