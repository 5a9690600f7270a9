"""Per-key processing in event-time order on a stream.

Spark hands a key's new rows to ``applyInPandasWithState`` in no particular order. The
helper here buffers them in the key's state, releases the rows the watermark has passed
in (time, tie-break) order to a step function together with a small carried state, and
sets an event-time timeout at the earliest row still buffered, so that rows are released
even when no new data arrives for the key. State survives restarts through the query
checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

STATE_SCHEMA = StructType([StructField("carry", StringType()), StructField("buffer", StringType())])

# step(key, carry, rows, watermark_us) -> (carry, output rows); rows are dicts with
# timestamps as epoch microseconds, in release order.
Step = Callable[[tuple, object, list, int], tuple]


def _micros(series: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(series):
        if getattr(series.dt, "tz", None) is not None:
            series = series.dt.tz_convert("UTC").dt.tz_localize(None)
        return series.astype("datetime64[us]").astype("int64")
    return series.astype("int64")


def process_in_event_time_order(df: DataFrame, keys: Sequence[str], ts: str, delay: str, columns: Sequence[str],
                                order: Sequence[str], step: Step, initial_carry, output_schema: StructType,
                                timestamp_columns: Sequence[str] = (), dedupe: Sequence[str] | None = None) -> DataFrame:
    """Run ``step`` per key over rows released in ``order`` once the watermark passes them.

    ``columns`` are the row fields handed to ``step`` (timestamps as epoch microseconds,
    including every name in ``timestamp_columns``); ``step`` returns the new carry and a list
    of output tuples matching ``output_schema``. ``dedupe`` names columns whose repeated
    values are redeliveries, dropped while within the watermark delay. A query can hold only
    one such stateful step, so several rules over one stream share one step keyed finely
    enough for all of them.
    """
    ts_cols = set(timestamp_columns) | {ts}
    ordered = list(order)

    def func(key, pdfs: Iterator[pd.DataFrame], state):
        if state.exists:
            carry_text, buffer_text = state.get
            carry = json.loads(carry_text)
            buffer = json.loads(buffer_text)
        else:
            carry, buffer = initial_carry, []
        for pdf in pdfs:
            pdf = pdf[list(columns)].copy()
            for c in ts_cols:
                pdf[c] = _micros(pdf[c])
            buffer.extend(pdf.astype(object).where(pdf.notna(), None).to_dict("records"))
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in ordered))
        ready = [r for r in buffer if r[ts] <= watermark_us]
        rest = [r for r in buffer if r[ts] > watermark_us]
        carry, out = step(key, carry, ready, watermark_us)
        if rest:
            state.update((json.dumps(carry), json.dumps(rest)))
            state.setTimeoutTimestamp(min(r[ts] for r in rest) // 1000 + 1)
        elif carry is None:
            state.remove()
        else:
            state.update((json.dumps(carry), "[]"))
        frame = pd.DataFrame(out, columns=[f.name for f in output_schema.fields])
        for f in output_schema.fields:
            if f.dataType.typeName() == "timestamp":
                frame[f.name] = pd.to_datetime(frame[f.name], unit="us")
        yield frame

    marked = df.withWatermark(ts, delay)
    if dedupe:
        marked = marked.dropDuplicatesWithinWatermark(list(dedupe))
    return (
        marked
        .groupBy(*keys)
        .applyInPandasWithState(func, output_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
