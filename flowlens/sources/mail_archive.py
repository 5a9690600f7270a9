"""Mail archives whose records and fields are separated by custom multi-character delimiters."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIL_FIELDS = ("message_id", "sent", "sender", "subject", "body", "reply_to")


def read_mail_archive(spark: SparkSession, path: str, record_sep: str = "##//##", field_sep: str = "#|#",
                      fields: Sequence[str] = MAIL_FIELDS, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per record with the kept fields as strings.

    Records are split by ``record_sep`` by the text reader itself, so a record may span
    many lines; fields are split on the literal ``field_sep``.
    """
    keep = list(keep or fields)
    text = spark.read.option("lineSep", record_sep).text(path)
    parts = text.where(F.col("value") != "").select(F.split("value", re.escape(field_sep), -1).alias("_f"))
    index = {name: i for i, name in enumerate(fields)}
    return parts.select(*[F.get(F.col("_f"), index[name]).alias(name) for name in keep])


def write_mail_archive(mails: DataFrame, path: str, record_sep: str = "##//##", field_sep: str = "#|#",
                       fields: Sequence[str] = MAIL_FIELDS) -> None:
    """Write mails as archive text: fields joined by ``field_sep`` (null as empty text), each
    record ended by ``record_sep``."""
    line = F.concat_ws(field_sep, *[F.coalesce(F.col(c), F.lit("")) for c in fields])
    mails.select(line.alias("value")).write.mode("errorifexists").option("lineSep", record_sep).text(path)
