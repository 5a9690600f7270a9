"""Text expressions for mail archives: month, sender address and relevant words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 stop words dropped from mail bodies before counting words.
STOP_WORDS = (
    "the", "i", "a", "an", "at", "are", "am", "for", "and", "or", "is", "there", "it", "this",
    "that", "on", "was", "by", "of", "to", "in", "message", "not", "be", "with", "you", "have",
    "as", "can",
)

# Any one white-space character: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mail_month(sent) -> Column:
    """The first seven characters of the sent time (``yyyy-MM``); null when shorter."""
    sent = _col(sent)
    return F.when(F.length(sent) >= 7, F.substring(sent, 1, 7))


def sender_address(sender) -> Column:
    """The text after the last '<' (all of it if there is none), less one final '>'."""
    after = F.substring_index(_col(sender), "<", -1)
    return F.regexp_replace(after, r">\z", "")


def tokenize(text, stop_words=STOP_WORDS) -> Column:
    """Relevant words of a text, in order with repeats.

    Lower-cases, splits on every single white-space character, keeps tokens made only of
    ASCII letters and drops stop words. ``word,`` is dropped, not trimmed. Null gives [].
    """
    tokens = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), WHITESPACE, -1)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: t.rlike(r"^[a-z]+\z") & ~F.array_contains(stops, t))


def split_on_spaces(line) -> Column:
    """Pieces of a line split on the single space character; trailing empty pieces are dropped,
    inner ones kept as ''. An empty line, with nothing to split on, is one empty piece."""
    trimmed = F.regexp_replace(_col(line), r" +\z", "")
    return F.when(_col(line) == "", F.array(F.lit(""))).when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
