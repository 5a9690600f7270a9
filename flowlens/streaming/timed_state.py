"""Stateful stream jobs whose state is typed, grows by appending, and is cleared by timers.

They need the RocksDB state store; ``use_rocksdb`` selects it for queries that the session starts from then on.
Times are epoch microseconds inside the state.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

HOUR_US = 3_600_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


class ShiftMonitor(StatefulProcessor):
    """Applies the work-time rule to a licence's trips once the watermark has passed their drop-off.

    Waiting trips are appended to a list, which is read only when the timer of the earliest one fires. The shift's
    start is forgotten ``forget_hours`` after it.
    """

    def __init__(self, work_hours: float = 12, restart_hours: float = 20, forget_hours: float = 28):
        self.work, self.restart, self.forget = (round(hours * HOUR_US) for hours in (work_hours, restart_hours, forget_hours))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "dropoff long, pickup long, file string, line_no long")
        self.shift = handle.getValueState("shift", "start long")
        self.alarm = handle.getValueState("alarm", "at long")

    def _wake(self, at: int | None) -> None:
        """Keep one timer: the earliest time at which there is something to do."""
        old = self.alarm.get()[0] if self.alarm.exists() else None
        if at == old:
            return
        if old is not None:
            self.handle.deleteTimer(old)
        if at is None:
            self.alarm.clear()
        else:
            self.handle.registerTimer(at)
            self.alarm.update((at,))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        trips = [(r.dropoff, r.pickup, r.file, r.line_no) for r in rows]
        self.waiting.appendList(trips)
        first = min(trip[0] for trip in trips) // 1000 + 1
        self._wake(min(first, self.alarm.get()[0]) if self.alarm.exists() else first)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.alarm.clear()
        now = timerValues.getCurrentWatermarkInMs() * 1000
        trips = sorted(self.waiting.get()) if self.waiting.exists() else []
        ready, rest = [t for t in trips if t[0] <= now], [t for t in trips if t[0] > now]
        start = self.shift.get()[0] if self.shift.exists() else None
        for dropoff, pickup, _, _ in ready:
            if start is None or pickup - start > self.restart:
                start = pickup
                yield Row(license_id=key[0], pickup=pickup, dropoff=dropoff, status="new_shift", start=start)
            elif pickup - start > self.work:
                yield Row(license_id=key[0], pickup=pickup, dropoff=dropoff, status="violation", start=start)
        if ready:
            self.waiting.put(rest) if rest else self.waiting.clear()
        if start is not None and now >= start + self.forget:
            start = None
        if start is None:
            self.shift.clear()
        else:
            self.shift.update((start,))
        times = [t[0] for t in rest] + ([start + self.forget] if start is not None else [])
        self._wake(min(times) // 1000 + 1 if times else None)

    def close(self) -> None:
        pass


def monitor_shifts(trips: DataFrame, delay: str, work_hours: float = 12) -> DataFrame:
    """Shift starts and rule breaches of a stream of trips; the rows are those of the batch job."""
    use_rocksdb(trips.sparkSession)
    marked = trips.where("license_id IS NOT NULL").withWatermark("dropoff_time", delay).select(
        "license_id", "dropoff_time", F.unix_micros("dropoff_time").alias("dropoff"), F.unix_micros("pickup_time").alias("pickup"), "file", "line_no")
    found = marked.groupBy("license_id").transformWithState(
        ShiftMonitor(work_hours), "license_id string, pickup long, dropoff long, status string, start long", "append", "EventTime")
    return found.select(
        "license_id", F.timestamp_micros("pickup").alias("pickup_time"), F.timestamp_micros("dropoff").alias("dropoff_time"), "status",
        F.timestamp_micros("start").alias("shift_start"), F.timestamp_micros(F.col("start") + round(work_hours * HOUR_US)).alias("shift_end"))


class Pairing(StatefulProcessor):
    """Keeps the first row of either side until one of the other side comes, then only a mark that drops copies.

    The mark is cleared ``forget_seconds`` after the match; a row without partner waits for ever.
    """

    def __init__(self, columns: list[str], schema: str, forget_seconds: int):
        self.columns, self.schema, self.forget = columns, schema, forget_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", f"left boolean, row struct<{self.schema}>")
        self.matched = handle.getValueState("matched", "at long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if self.matched.exists():
            return
        held = self.waiting.get() if self.waiting.exists() else None
        before = held
        for new in rows:
            row = new["row"]
            row = tuple(row.values()) if isinstance(row, dict) else tuple(row)
            if held is None:
                held = (new["is_left"], row)
            elif held[0] != new["is_left"]:
                left, right = (held[1], row) if held[0] else (row, held[1])
                self.waiting.clear()
                at = max(0, timerValues.getCurrentWatermarkInMs()) + self.forget
                self.matched.update((at,))
                self.handle.registerTimer(at)
                # Each side leaves the other's columns null.
                yield Row(**dict(zip(self.columns, (*key, *(a if a is not None else b for a, b in zip(left, right))))))
                return
        if before is None and held is not None:
            self.waiting.update(held)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.matched.clear()
        return iter(())

    def close(self) -> None:
        pass


def pair_streams(left: DataFrame, right: DataFrame, key: str, forget_seconds: int = 3600) -> DataFrame:
    """One row per ``key`` with the other columns of both streams, whichever side comes first and however late.

    Rows count by their time of arrival, so none is ever too late. The sides share no column but ``key``; rows
    without key never pair. Copies are dropped until ``forget_seconds`` after the match.
    """
    use_rocksdb(left.sparkSession)
    ours, theirs = ([f for f in side.schema.fields if f.name != key] for side in (left, right))
    empty = lambda fields: [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    shape = lambda side, is_left, columns: side.where(F.col(key).isNotNull()).select(key, F.lit(is_left).alias("is_left"), F.struct(*columns).alias("row"))
    both = shape(left, True, [*(f.name for f in ours), *empty(theirs)]).unionByName(shape(right, False, [*empty(ours), *(f.name for f in theirs)]))
    schema = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in ours + theirs)
    arrived = both.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
    pairing = Pairing([key, *(f.name for f in ours + theirs)], schema, forget_seconds)
    return arrived.groupBy(key).transformWithState(
        pairing, f"{key} {left.schema[key].dataType.simpleString()}, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ours + theirs), "append", "EventTime")
