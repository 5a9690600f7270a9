"""Protobuf encoding and decoding of call events, batch by batch through Arrow.

The message layout (field names, numbers and enum numbering) is the ``CallEvent``
schema of the call signalling protocol; the descriptors are built in code with the
installed ``google.protobuf`` runtime, so no generated classes or compiler are needed.
Null columns stay unset when encoding, and unset fields decode to null, not defaults.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, FloatType, LongType, StringType, StructField, StructType

from ..session import spread_for_python

# Enum values of the protocol, in declared order; each value's number is its position.
ENUMS = {
    "CallState": ["unknown_call_state", "initialized", "ringing", "answered", "progress", "completed",
                  "failed", "busy", "noanswer", "canceled"],
    "SignalingEventType": ["unknown_event_type", "pdd", "call_state"],
    "CallEventType": ["unknown_call_event", "signaling_event"],
    "Country": ["unknown_country", "br", "ca", "cl", "fr", "gb", "in", "it", "mx", "nl", "us"],
    "Direction": ["unknown_direction", "inbound", "outbound"],
    "Carrier": ["unknown_carrier", "telco_a", "telco_b", "telco_c", "telco_d", "telco_e"],
}

# Messages of the protocol: (field name, number, type) where type is a scalar type name,
# an enum name or a message name.
MESSAGES = {
    "PddEvent": [("pdd", 1, "float")],
    "CallStateEvent": [("state", 1, "CallState")],
    "SignalingEvent": [("name", 1, "string"), ("event_type", 2, "SignalingEventType"),
                       ("pdd", 3, "PddEvent"), ("call_state", 4, "CallStateEvent")],
    "Dimensions": [("country", 1, "Country"), ("direction", 2, "Direction"), ("carrier", 3, "Carrier"),
                   ("route", 4, "string")],
    "CallEvent": [("event_time", 1, "uint64"), ("logged_event_time", 2, "uint64"), ("event_id", 3, "string"),
                  ("route_id", 4, "string"), ("event_type", 5, "CallEventType"),
                  ("signaling_event", 6, "SignalingEvent"), ("event_dimensions", 7, "Dimensions")],
    "Stats": [("min", 1, "double"), ("p25", 2, "double"), ("median", 3, "double"), ("p75", 4, "double"),
              ("p90", 5, "double"), ("p95", 6, "double"), ("p99", 7, "double"), ("max", 8, "double"),
              ("mean", 9, "double"), ("sd", 10, "double"), ("variance", 11, "double")],
    "Histogram": [("bin1", 1, "double"), ("bin2", 2, "double"), ("bin3", 3, "double"), ("bin4", 4, "double"),
                  ("bin5", 5, "double"), ("bin6", 6, "double")],
    "MetricAggregation": [("metric", 1, "string"), ("window_start", 2, "uint64"), ("window_end", 3, "uint64"),
                          ("window_interval", 4, "string"), ("samples", 5, "uint32"), ("stats", 6, "Stats"),
                          ("histogram", 7, "Histogram"), ("dimensions", 8, "Dimensions"),
                          ("dimension_hash", 10, "string")],
}

CALL_EVENT_SCHEMA = StructType([
    StructField("event_time", LongType()),
    StructField("logged_event_time", LongType()),
    StructField("event_id", StringType()),
    StructField("route_id", StringType()),
    StructField("event_type", StringType()),
    StructField("signaling_event", StructType([
        StructField("name", StringType()),
        StructField("event_type", StringType()),
        StructField("pdd", StructType([StructField("pdd", FloatType())])),
        StructField("call_state", StructType([StructField("state", StringType())])),
    ])),
    StructField("event_dimensions", StructType([
        StructField("country", StringType()),
        StructField("direction", StringType()),
        StructField("carrier", StringType()),
        StructField("route", StringType()),
    ])),
])


@lru_cache(maxsize=1)
def _message_class(name: str = "CallEvent"):
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FileDescriptorProto(name="flowlens_calls.proto", package="flowlens.calls", syntax="proto2")
    for enum_name, values in ENUMS.items():
        e = fd.enum_type.add(name=enum_name)
        for number, value in enumerate(values):
            e.value.add(name=value, number=number)
    scalar = {"float": descriptor_pb2.FieldDescriptorProto.TYPE_FLOAT,
              "double": descriptor_pb2.FieldDescriptorProto.TYPE_DOUBLE,
              "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
              "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
              "uint64": descriptor_pb2.FieldDescriptorProto.TYPE_UINT64}
    for msg_name, fields in MESSAGES.items():
        m = fd.message_type.add(name=msg_name)
        for field_name, number, kind in fields:
            f = m.field.add(name=field_name, number=number, label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
            if kind in scalar:
                f.type = scalar[kind]
            elif kind in ENUMS:
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_ENUM
                f.type_name = f".flowlens.calls.{kind}"
            else:
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".flowlens.calls.{kind}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"flowlens.calls.{name}"))


def _fill(msg, row: dict) -> None:
    for field in msg.DESCRIPTOR.fields:
        value = row.get(field.name)
        if value is None:
            continue
        if field.message_type is not None:
            sub = getattr(msg, field.name)
            sub.SetInParent()
            _fill(sub, value)
        elif field.enum_type is not None:
            number = field.enum_type.values_by_name.get(value)
            if number is None:
                raise ValueError(f"{field.name}: {value!r} is not a {field.enum_type.name} value")
            setattr(msg, field.name, number.number)
        else:
            setattr(msg, field.name, value)


def _read(msg) -> dict:
    out = {}
    for field in msg.DESCRIPTOR.fields:
        if not msg.HasField(field.name):
            out[field.name] = None
        elif field.message_type is not None:
            out[field.name] = _read(getattr(msg, field.name))
        elif field.enum_type is not None:
            value = field.enum_type.values_by_number.get(getattr(msg, field.name))
            out[field.name] = value.name if value is not None else None
        else:
            out[field.name] = getattr(msg, field.name)
    return out


def encode_call_event(row: dict) -> bytes:
    """Serialise one event (a dict shaped like the call event schema)."""
    msg = _message_class()()
    _fill(msg, row)
    return msg.SerializeToString()


def decode_call_event(payload: bytes) -> dict:
    """Parse one serialised event into a dict shaped like the call event schema."""
    msg = _message_class()()
    msg.ParseFromString(payload)
    return _read(msg)


_ARROW = {"uint64": pa.int64(), "float": pa.float32()}


def _python_values(column, kind: str) -> Iterator:
    """The values of an Arrow column that holds fields of type ``kind``: messages as dicts, the rest as plain values.
    ``to_pylist`` makes an object of its own for every value first, which takes several times as long."""
    present = column.drop_null()
    if kind in MESSAGES:
        names = [name for name, _, _ in MESSAGES[kind]]
        parts = [_python_values(pc.struct_field(present, name), part) for name, _, part in MESSAGES[kind]]
        values = (dict(zip(names, row)) for row in zip(*parts))
    else:
        values = iter(present.to_numpy(zero_copy_only=False).tolist())
    return (next(values) if there else None for there in column.is_valid().to_numpy(zero_copy_only=False).tolist())


def _encode_row(cls, row: dict) -> tuple[bytes | None, str | None]:
    """The serialised event, or the reason why it can't be encoded."""
    try:
        return cls(**row).SerializeToString(), None
    except (ValueError, TypeError):
        pass
    try:  # Field by field, which names the one at fault.
        return encode_call_event(row), None
    except (ValueError, TypeError) as exc:
        return None, f"encode: {exc}"


def encode_call_events(events: DataFrame, payload: str = "payload", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``payload`` (serialised event) and ``error`` (why it could not be encoded).

    ``keep`` names the columns of ``events`` to return beside them, all if not given. Every one of them travels
    to Python and back, so leave out what isn't needed afterwards."""
    fields = CALL_EVENT_SCHEMA.fieldNames()
    kept = [f for f in events.schema.fields if keep is None or f.name in keep]
    sent = events.select(*dict.fromkeys([*fields, *[f.name for f in kept]]))
    out_schema = StructType([*kept, StructField(payload, BinaryType()), StructField("error", StringType())])

    def run(batches):
        cls = _message_class()
        for batch in batches:
            rows = _python_values(batch.select(fields).to_struct_array(), "CallEvent")
            encoded = [_encode_row(cls, row) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array([data for data, _ in encoded], pa.binary()),
                 pa.array([error for _, error in encoded], pa.string())],
                names=out_schema.fieldNames(),
            )

    return spread_for_python(sent).mapInArrow(run, out_schema)


def _field_columns(messages: list, kind: str) -> list[pa.Array]:
    """One Arrow column per field of the messages, which are all of type ``kind`` or None."""
    columns = []
    for name, _, part in MESSAGES[kind]:
        if part in MESSAGES:
            inner = [getattr(m, name) if m is not None and m.HasField(name) else None for m in messages]
            absent = pa.array([m is None for m in inner], pa.bool_())
            columns.append(pa.StructArray.from_arrays(_field_columns(inner, part), [n for n, _, _ in MESSAGES[part]], mask=absent))
            continue
        # Only a default value leaves open whether the field was set.
        values = [None if m is None else getattr(m, name) or (getattr(m, name) if m.HasField(name) else None) for m in messages]
        if part in ENUMS:
            values = map(dict(enumerate(ENUMS[part])).get, values)
        columns.append(pa.array(values, _ARROW.get(part, pa.string())))
    return columns


def decode_call_events(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode ``payload`` into the call event columns plus ``error``; an earlier ``error``
    column (from encoding) is kept when present."""
    has_error = "error" in records.columns
    out_schema = StructType([*CALL_EVENT_SCHEMA.fields, StructField("error", StringType())])

    def run(batches):
        cls = _message_class()
        for batch in batches:
            messages = [None] * batch.num_rows
            errors = batch.column("error").to_numpy(zero_copy_only=False).tolist() if has_error else [None] * batch.num_rows
            for i, data in enumerate(batch.column(payload).to_numpy(zero_copy_only=False).tolist()):
                if errors[i] is not None:
                    continue
                if data is None:
                    errors[i] = "decode: no payload"
                    continue
                try:
                    messages[i] = cls.FromString(data)
                except Exception as exc:
                    errors[i] = f"decode: {exc}"
            yield pa.RecordBatch.from_arrays([*_field_columns(messages, "CallEvent"), pa.array(errors, pa.string())], names=out_schema.fieldNames())

    return records.select(payload, *["error"] * has_error).mapInArrow(run, out_schema)


def encode_metric_aggregations(metrics: DataFrame, payload: str = "payload") -> DataFrame:
    """``dimension_hash`` and ``payload``: each metric row (the ``call_metrics`` layout)
    serialised as a ``MetricAggregation`` record for publishing; null when a dimension is
    not a value of its enum."""
    columns = [name for name, _, _ in MESSAGES["MetricAggregation"]]
    out_schema = StructType([StructField("dimension_hash", StringType()), StructField(payload, BinaryType())])

    def run(batches):
        cls = _message_class("MetricAggregation")
        for batch in batches:
            rows = batch.select(columns).to_pylist()
            payloads = []
            for row in rows:
                msg = cls()
                try:
                    _fill(msg, row)
                    payloads.append(msg.SerializeToString())
                except (ValueError, TypeError):
                    payloads.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("dimension_hash"), pa.array(payloads, pa.binary())],
                                             names=["dimension_hash", payload])

    return metrics.select(*columns).mapInArrow(run, out_schema)


def decode_metric_aggregation(data: bytes) -> dict:
    """Parse one serialised ``MetricAggregation`` into a dict."""
    msg = _message_class("MetricAggregation")()
    msg.ParseFromString(data)
    return _read(msg)
