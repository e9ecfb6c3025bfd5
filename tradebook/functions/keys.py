"""Repeatable transaction ids.

A transaction's id is the MD5 of a length-prefixed rendering of its duplicate key (account plus
sixteen typed fields) and its occurrence among identical records of its file. The rendering is
injective, so equal ids mean equal keys and occurrence, and reruns, partitioning and batch sizes
cannot change an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebook.schemas import KEY_COLUMNS


def render_value(c: Column) -> Column:
    """A typed value as text: timestamps `yyyy-MM-dd HH:mm:ss`, dates `yyyy-MM-dd`, decimals
    plainly with their scale, text as is."""
    # A cast, unlike `date_format`, keeps zone-less times out of the session's time zone.
    return c.cast("string")


def _piece(c: Column) -> Column:
    text = render_value(c)
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def key_text(columns: list[str] | None = None) -> Column:
    """The length-prefixed rendering of the duplicate key; `~` stands for NULL."""
    return F.concat(*[_piece(F.col(c)) for c in columns or KEY_COLUMNS])


def key_id(values: list[Column]) -> Column:
    """Sixteen bytes that stand for a whole key, so that joins need not compare its fields.

    Equal keys, NULL matching NULL, have equal ids.
    """
    return F.unhex(F.md5(F.concat(*[_piece(value) for value in values])))


def transaction_id(occurrence: Column) -> Column:
    """Lower-case hex MD5 of the key rendering, `#` and the occurrence."""
    return F.md5(F.concat(key_text(), F.lit("#"), occurrence.cast("string")))


def annotation_id(convert_id: Column) -> Column:
    """An annotation's own id: the MD5 of `a:` and its transaction's id."""
    return F.md5(F.concat(F.lit("a:"), convert_id))
