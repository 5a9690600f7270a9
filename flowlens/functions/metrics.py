"""Metric helpers for call events: rounding, reporting windows, dimension keys, state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = ("country", "direction", "carrier", "route")

# Compact numeric codes of call states; any other state has no code.
CALL_STATE_CODES = {"initialized": 0, "answered": 1, "completed": 2, "failed": 3}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_metric(x) -> Column:
    """Two decimals, halves rounded towards +infinity: floor(x*100 + 0.5)/100."""
    return F.floor(_col(x).cast("double") * 100 + 0.5) / 100


def dimension_hash(*cols) -> Column:
    """A 22-character URL-safe key of a dimension set: the MD5 of its compact JSON object
    (fields in the given order, null fields omitted), base64 without padding."""
    names = cols or DIMENSIONS
    obj = F.to_json(F.struct(*[_col(c).alias(c if isinstance(c, str) else f"f{i}") for i, c in enumerate(names)]))
    digest = F.base64(F.unhex(F.md5(obj)))
    return F.translate(F.regexp_replace(digest, "=+$", ""), "+/", "-_")


def interval_label(minutes: int) -> str:
    """'Nm' below an hour, 'Nh' below a day, else 'Nd' (whole units)."""
    if minutes < 60:
        return f"{minutes}m"
    if minutes < 1440:
        return f"{minutes // 60}h"
    return f"{minutes // 1440}d"


def event_window(millis, minutes: int = 5) -> tuple[Column, Column]:
    """UTC reporting window (start, end) in epoch ms of an event time in epoch ms.

    Windows of 1 to 60 minutes restart at every hour; longer ones are epoch-aligned.
    """
    if minutes < 1:
        raise ValueError("window interval must be at least one minute")
    ms = _col(millis)
    length = minutes * 60_000
    if minutes <= 60:
        hour = F.floor(ms / 3_600_000) * 3_600_000
        minute = F.floor((ms - hour) / 60_000)
        start = hour + F.floor(minute / minutes) * length
    else:
        start = F.floor(ms / length) * length
    return start.cast("long"), (start + length).cast("long")


def call_state_code(state) -> Column:
    """Numeric code of a call state name, null for states without one."""
    mapping = F.create_map(*[x for k, v in CALL_STATE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(state))
