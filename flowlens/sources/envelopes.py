"""Ingest envelopes ``(headers map<string,string>, body binary)``: routing to a search
index and decoding of CSV, JSON, Avro and alert bodies into documents.

Every decoder returns one row per envelope with an ``error`` column; rejected bodies
(empty, not UTF-8, malformed) get a reason and no document, so they can be quarantined.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from ..session import spread_for_python
from .common import INTEGER_TEXT, first_error

DEFAULT = "default"
EMPLOYEE_FIELDS = "id:int,name:string,currentEmployee:boolean,leaves:float"


def header(name: str) -> Column:
    """A header value, null when the key is absent."""
    return F.try_element_at(F.col("headers"), F.lit(name))


def _configured(value: str | None) -> str:
    return value if value is not None and value.strip() else DEFAULT


def route_static(envelopes: DataFrame, index: str | None = None, doc_type: str | None = None) -> DataFrame:
    """Every event to the configured index and type (blank means 'default'), no document id."""
    return envelopes.select(
        header("stream").alias("stream"),
        F.lit(_configured(index)).alias("index"),
        F.lit(_configured(doc_type)).alias("doc_type"),
        F.lit(None).cast("string").alias("doc_id"),
    )


def routing_columns(index: str | None = None, doc_type: str | None = None) -> list[Column]:
    """index and doc_type from headers when the key is present (even empty), else the
    configuration, else 'default'; doc_id from headers when present and non-empty."""
    def has(k):
        return F.map_contains_key(F.col("headers"), F.lit(k))

    doc_id = header("id")
    return [
        F.when(has("index"), header("index")).otherwise(F.lit(_configured(index))).alias("index"),
        F.when(has("type"), header("type")).otherwise(F.lit(_configured(doc_type))).alias("doc_type"),
        F.when(doc_id != "", doc_id).alias("doc_id"),
    ]


def route_by_headers(envelopes: DataFrame, index: str | None = None, doc_type: str | None = None) -> DataFrame:
    """Index, type and id of each event from its headers, falling back to configuration."""
    return envelopes.select(header("stream").alias("stream"), *routing_columns(index, doc_type))


def of_stream(envelopes: DataFrame, stream: str) -> DataFrame:
    return envelopes.where(header("stream") == stream)


def _body_checks() -> list[tuple[Column, str]]:
    body = F.col("body")
    return [
        (body.isNotNull() & (F.length(body) > 0), "empty body"),
        (F.is_valid_utf8(body.cast("string")), "body is not UTF-8"),
    ]


def parse_field_list(fields: str) -> list[tuple[str, str]]:
    """``name:type,name:type`` with types string, int, float or boolean."""
    out = []
    for item in fields.split(","):
        name, _, kind = item.strip().partition(":")
        kind = kind.strip().lower() or "string"
        if kind not in ("string", "int", "float", "boolean"):
            raise ValueError(f"unsupported field type {kind!r}")
        out.append((name.strip(), kind))
    return out


def csv_to_documents(envelopes: DataFrame, fields: str = EMPLOYEE_FIELDS, delimiter: str = ",") -> DataFrame:
    """``document``: a JSON object of the typed CSV fields of the body, or ``error``.

    The body is split on the ``delimiter`` regular expression with no quoting or trimming;
    the field count must match, ints and floats must parse, and a boolean is true only for
    case-insensitive 'true'.
    """
    spec = parse_field_list(fields)
    parts = F.split(F.col("body").cast("string"), delimiter, -1)
    df = envelopes.withColumn("_f", parts)
    checks = _body_checks() + [(F.size("_f") == len(spec), f"expected {len(spec)} fields")]
    typed = []
    for i, (name, kind) in enumerate(spec):
        raw = F.get(F.col("_f"), i)
        if kind == "int":
            value = raw.try_cast("int")
            checks.append((raw.rlike(INTEGER_TEXT) & value.isNotNull(), f"{name} is not an int"))
        elif kind == "float":
            value = raw.try_cast("float")
            checks.append((value.isNotNull(), f"{name} is not a float"))
        elif kind == "boolean":
            value = F.lower(raw) == "true"
        else:
            value = raw
        typed.append(value.alias(name))
    df = df.withColumn("_e", first_error(*checks))
    doc = F.when(F.col("_e").isNull(), F.to_json(F.struct(*typed)))
    return df.select("*", doc.alias("document"), F.col("_e").alias("error")).drop("_f", "_e")


def _json_problem(text: str | None) -> str | None:
    def no_constants(name):
        raise ValueError(f"{name} is not JSON")

    try:
        json.loads(text, parse_constant=no_constants, parse_int=str)  # integers may have any length
    except (ValueError, TypeError) as exc:
        return f"not JSON: {exc}"
    except RecursionError:
        return deep_json_problem(text)
    return None


_JSON_TOKEN = re.compile(
    r'[ \t\n\r]*(?:([][{},:])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))')


def deep_json_problem(text: str) -> str | None:
    """Why a text is not exactly one JSON value, found with a list of open brackets, so it can be nested to any depth."""
    at, closers, expected = 0, [], {"value"}
    end = len(text.rstrip(" \t\n\r"))
    while at < end:
        token = _JSON_TOKEN.match(text, at)
        mark, string, _ = token.groups() if token else ("", None, None)
        if mark and closers and mark == closers[-1] and "close" in expected:
            closers.pop()
            expected = {"comma", "close"}
        elif mark and mark in "[{" and "value" in expected:
            closers.append("]" if mark == "[" else "}")
            expected = {"value", "close"} if mark == "[" else {"key", "close"}
        elif mark == "," and "comma" in expected and closers:
            expected = {"value"} if closers[-1] == "]" else {"key"}
        elif mark == ":" and "colon" in expected:
            expected = {"value"}
        elif mark is None and string and "key" in expected:
            expected = {"colon"}
        elif mark is None and "value" in expected:
            expected = {"comma", "close"}
        else:
            return f"not JSON: unexpected text at character {at}"
        at = token.end()
    return None if expected == {"comma", "close"} and not closers else "not JSON: unexpected end"


@pandas_udf(StringType())
def json_problem(texts: pd.Series) -> pd.Series:
    """Why a text is not exactly one JSON value, or null."""
    return texts.map(lambda t: None if t is None else _json_problem(t))


def json_to_documents(envelopes: DataFrame) -> DataFrame:
    """Well-formed JSON bodies pass unchanged as ``document``; others get ``error``."""
    envelopes = spread_for_python(envelopes)
    text = F.col("body").cast("string")
    checks = _body_checks()
    df = envelopes.withColumn("_e", first_error(*checks))
    df = df.withColumn("_e", F.coalesce(F.col("_e"), json_problem(F.when(F.col("_e").isNull(), text))))
    return df.select("*", F.when(F.col("_e").isNull(), text).alias("document"), F.col("_e").alias("error")).drop("_e")


class _Reader:
    """Bare Avro binary decoding of the few primitive types the user record needs."""

    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def long(self) -> int:
        shift = result = 0
        while True:
            if self.pos >= len(self.data):
                raise ValueError("truncated varint")
            b = self.data[self.pos]
            self.pos += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                return (result >> 1) ^ -(result & 1)
            shift += 7
            if shift > 63:
                raise ValueError("varint too long")

    def int(self) -> int:
        v = self.long()
        if not -(2**31) <= v < 2**31:
            raise ValueError("int out of range")
        return v

    def string(self) -> str:
        n = self.long()
        if n < 0 or self.pos + n > len(self.data):
            raise ValueError("truncated string")
        raw = self.data[self.pos:self.pos + n]
        self.pos += n
        return raw.decode("utf-8")

    def union(self, read, null_branch: int = 1):
        branch = self.long()
        if branch == null_branch:
            return None
        if branch != 1 - null_branch:
            raise ValueError(f"bad union branch {branch}")
        return read()


def decode_user(data: bytes) -> str:
    """JSON of one bare Avro ``User {name: string; gender: [string, null]; id: [int, null]}``."""
    r = _Reader(data)
    user = {"name": r.string(), "gender": r.union(r.string), "id": r.union(r.int)}
    if r.pos != len(data):
        raise ValueError("trailing bytes")
    return json.dumps(user, ensure_ascii=False, separators=(",", ":"))


def _user_or_error(data) -> tuple[str | None, str | None]:
    if data is None or len(data) == 0:
        return None, "empty body"
    try:
        return decode_user(bytes(data)), None
    except (ValueError, UnicodeDecodeError) as exc:
        return None, f"not an Avro user: {exc}"


@pandas_udf(StructType([StructField("document", StringType()), StructField("error", StringType())]))
def avro_users(bodies: pd.Series) -> pd.DataFrame:
    """Decode a batch of bodies; per row a JSON document or an error."""
    pairs = [_user_or_error(b) for b in bodies]
    return pd.DataFrame(pairs, columns=["document", "error"])


def avro_to_documents(envelopes: DataFrame) -> DataFrame:
    """Bare Avro user records as flat JSON documents (null for the null branch)."""
    envelopes = spread_for_python(envelopes)
    return envelopes.withColumn("_u", avro_users(F.col("body"))).select(
        "*", F.col("_u.document").alias("document"), F.col("_u.error").alias("error")).drop("_u")


def decode_alerts(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Alert lines of at least four comma-separated fields with an integer first field:
    id, msg, continent, country (extra fields ignored); others get ``error``. ``keep`` columns are copied."""
    parts = F.split(F.col("body").cast("string"), ",", -1)
    df = envelopes.withColumn("_f", parts)
    first = F.get(F.col("_f"), 0)
    ident = first.try_cast("int")
    checks = _body_checks() + [
        (F.size("_f") >= 4, "expected at least 4 fields"),
        (first.rlike(INTEGER_TEXT) & ident.isNotNull(), "id is not an int"),
    ]
    df = df.withColumn("_e", first_error(*checks))
    ok = F.col("_e").isNull()
    return df.select(
        *keep, F.when(ok, ident).alias("id"),
        F.when(ok, F.get(F.col("_f"), 1)).alias("msg"),
        F.when(ok, F.get(F.col("_f"), 2)).alias("continent"),
        F.when(ok, F.get(F.col("_f"), 3)).alias("country"),
        F.col("_e").alias("error"),
    )


def index_documents(decoded: DataFrame, index: str | None, doc_type: str | None,
                    columns: Sequence[str] = ("index", "doc_type", "doc_id", "document", "error")) -> DataFrame:
    """Routing plus document and error, the shape the search sink takes."""
    return decoded.select(*routing_columns(index, doc_type), "document", "error").select(*columns)


def accepted_by_index(index) -> Column:
    """Whether a search index takes a document for the index of this name: not blank, no upper-case letter."""
    return F.coalesce(index.rlike(r"\S") & ~index.rlike(r"\p{Lu}"), F.lit(False))


def feed_documents(envelopes: DataFrame, feeds: dict[str, tuple], *columns) -> DataFrame:
    """``stream``, the routing, ``document`` and ``error`` of every envelope of ``feeds``, and further ``columns``.

    ``feeds`` maps a stream name to its decoder and its default index and type.
    """
    return reduce(DataFrame.unionByName, (
        decode(of_stream(envelopes, name)).select(F.lit(name).alias("stream"), *routing_columns(index, doc_type), "document", "error", *columns)
        for name, (decode, index, doc_type) in feeds.items()
    ))


DOCUMENT_FEEDS = {"employees": (csv_to_documents, "employees", "doc"), "activity": (json_to_documents, "", ""), "users": (avro_to_documents, "users", "doc")}


def newest_documents(envelopes: DataFrame, feeds: dict[str, tuple]) -> DataFrame:
    """``stream, index, doc_type, doc_id, sent_ms, document``: what an index holds after all ``feeds``.

    Of documents with the same index, type and id the one sent last stays, a missing or malformed ``timestamp``
    header counting as earliest; documents without an id are all kept.
    """
    sent = F.when(header("timestamp").rlike(INTEGER_TEXT), header("timestamp").try_cast("long"))
    docs = feed_documents(envelopes, feeds, sent.alias("sent_ms")).drop("error").where(F.col("document").isNotNull() & accepted_by_index(F.col("index")))
    newest = docs.where("doc_id IS NOT NULL").groupBy("index", "doc_type", "doc_id").agg(
        F.max(F.struct("sent_ms", "stream", "document")).alias("_last"))
    return newest.select("_last.stream", "index", "doc_type", "doc_id", "_last.sent_ms", "_last.document").unionByName(
        docs.where("doc_id IS NULL"))
