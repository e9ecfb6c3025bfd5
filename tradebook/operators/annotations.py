"""The journal's annotation rows: costs, days past expiry, bar prices and hand edits.

An annotation belongs to one transaction (`convertID` = the transaction's id). These functions
are pure DataFrame transforms; `tradebook.ledger` stores their results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions import (
    annotation_id,
    days_past_expiry,
    parse_bool,
    round_price,
    strip_space,
    truncate_volume,
)
from tradebook.functions.parse import wall_clock
from tradebook.schemas import ANNOTATIONS, MANUAL_FIELDS

PRICE_COLUMNS = ["symHigh", "symLow", "symClose", "symVol"]

# Types of the hand-edited journal fields.
MANUAL_TYPES = {
    "IVR": "decimal(38,2)", "symOrder": "decimal(38,2)", "delta": "decimal(38,2)",
    "theta": "decimal(38,2)", "stratID": "decimal(38,0)", "strategy": "string",
    "status": "string", "rollLink": "boolean", "notes": "string",
}


def _clock(as_of: dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else wall_clock(as_of)


def commfee(c: Column = None, f: Column = None) -> Column:
    """Commissions + Fees, exact at scale 2; NULL if either is NULL."""
    c = F.col("Commissions") if c is None else c
    f = F.col("Fees") if f is None else f
    return F.try_add(c, f).cast("decimal(38,2)")


def valuecf() -> Column:
    """Commissions + Fees + Value; NULL if any operand is NULL."""
    return F.try_add(commfee(), F.col("Value")).cast("decimal(38,2)")


def trade_costs(transactions: DataFrame) -> DataFrame:
    """Each transaction's combined costs and its value after costs.

    A transaction id is unique, so this is a projection, not an aggregation.
    """
    return transactions.select("id", commfee().alias("commfee"), valuecf().alias("valuecf"))


def _seed_columns(as_of: dt.datetime | Column, priced: bool = False) -> list[Column]:
    clock = _clock(as_of)
    cols = {
        "id": annotation_id(F.col("id")),
        "convertID": F.col("id"),
        "source_file": F.col("source_file"),
        "line_no": F.col("line_no"),
        "updateDate": clock,
        "commfee": commfee(),
        "valuecf": valuecf(),
        "dte": days_past_expiry(F.col("ExpirationDate"), clock),
        "rollLink": F.lit(False),
        "trade_month": F.col("trade_month"),
    } | {c: F.col(c) for c in PRICE_COLUMNS if priced}
    return [(cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ANNOTATIONS.fields]


def seed_rows(transactions: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """A fresh annotation for each given transaction: costs, dte and rollLink = false.

    Manual columns are NULL, and so are prices unless the transactions carry them (`with_prices`);
    `dte` is frozen at the clock of the seeding.
    """
    return transactions.select(*_seed_columns(as_of, "symClose" in transactions.columns))


def with_seeds(transactions: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Transactions beside their fresh annotation, which needs no join.

    Columns of both keep the transaction's value; the annotation's own id is not included.
    """
    both = set(transactions.columns)
    return transactions.select("*", *[
        column for field, column in zip(ANNOTATIONS.fields, _seed_columns(as_of))
        if field.name not in both])


def is_price_candidate() -> Column:
    """An equity or option trade with a symbol (an empty one qualifies)."""
    return (F.lower(F.col("Type")) == "trade") & F.lower(F.col("InstrumentType")).startswith(
        "equity") & F.col("Symbol").isNotNull()


def unpriced(annotated: DataFrame) -> DataFrame:
    """The candidates among transactions that carry their annotation."""
    return annotated.filter(is_price_candidate() & F.col("symClose").isNull())


def price_candidates(transactions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Equity and option trades whose annotation has no close yet (or that have no annotation),
    with every transaction column."""
    a = annotations.select(F.col("convertID"), F.col("symClose"))
    return (transactions.filter(is_price_candidate())
            .join(a, transactions["id"] == a["convertID"], "left")
            .filter(F.col("symClose").isNull())
            .drop("convertID", "symClose"))


def clean_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day: the vendor's duplicate rows are exact copies."""
    return bars.dropDuplicates(["symbol", "bar_date"])


def lookup_daily_bars(candidates: DataFrame, bars: DataFrame, how: str = "inner") -> DataFrame:
    """Each candidate beside its symbol's bar on the trade's calendar day (by default, if any).

    The trade time is wall-clock, so an evening trade keeps its day. The bar side is the smaller
    one; adaptive execution broadcasts it when its measured size allows and shuffles otherwise.
    """
    b = clean_bars(bars).select(
        F.col("symbol").alias("_bar_symbol"), F.col("bar_date").alias("_bar_date"),
        F.col("high").alias("High"), F.col("low").alias("Low"), F.col("close").alias("Close"),
        F.col("volume").alias("Volume"))
    c = candidates.withColumn("trade_date", F.to_date("Date"))
    return c.join(b, (c["Symbol"] == b["_bar_symbol"]) & (c["trade_date"] == b["_bar_date"]),
                  how).drop("_bar_symbol", "_bar_date")


def _has_close() -> Column:
    return F.col("Close").isNotNull() & ~F.isnan(F.col("Close"))


def _stored_prices() -> list[Column]:
    return [round_price(F.col("High")), round_price(F.col("Low")), round_price(F.col("Close")),
            truncate_volume(F.col("Volume")).cast("decimal(38,2)")]


def priced_rows(candidates: DataFrame, bars: DataFrame) -> DataFrame:
    """Prices for candidates whose bar has a usable close, rounded as stored."""
    looked = lookup_daily_bars(candidates, bars)
    return looked.filter(_has_close()).select(
        "*", *[price.alias(c) for c, price in zip(PRICE_COLUMNS, _stored_prices())])


def with_prices(transactions: DataFrame, bars: DataFrame) -> DataFrame:
    """All given transactions with their prices, NULL where `priced_rows` would have no row."""
    looked = lookup_daily_bars(transactions, bars, "left")
    priced = is_price_candidate() & _has_close()
    return looked.select(*transactions.columns, *[
        F.when(priced, price).alias(c) for c, price in zip(PRICE_COLUMNS, _stored_prices())])


def update_prices(annotations: DataFrame, priced: DataFrame) -> DataFrame:
    """Set the four price columns of priced annotations; every other column is kept.

    `priced` holds `id` (the transaction id) and the four price columns.
    """
    p = priced.select(F.col("id").alias("_p_id"), *[F.col(c).alias(f"_p_{c}")
                                                    for c in PRICE_COLUMNS])
    joined = annotations.join(p, annotations["convertID"] == p["_p_id"], "left")
    matched = F.col("_p_id").isNotNull()
    return joined.select(*[
        (F.when(matched, F.col(f"_p_{c}")).otherwise(F.col(c)) if c in PRICE_COLUMNS
         else F.col(c)).alias(c)
        for c in annotations.columns])


def canonical_field(field: Column) -> Column:
    """The canonical spelling of a journal field name (case and outer space ignored), or NULL."""
    f = F.lower(strip_space(field))
    out = F.lit(None).cast("string")
    for name in reversed(MANUAL_FIELDS):
        out = F.when(f == name.lower(), F.lit(name)).otherwise(out)
    return out


def latest_edits(edits: DataFrame) -> DataFrame:
    """The winning edit per export line and journal field: latest edited_at, ties to the larger
    edit_id. Edits naming unknown fields are dropped; `edits` counts all edits of the group.

    One aggregation with map-side combining; `max_by` keeps a NULL new value when it wins.
    """
    order = F.struct(F.col("edited_at"), F.col("edit_id"))
    return (edits.withColumn("field", canonical_field(F.col("field")))
            .filter(F.col("field").isNotNull())
            .groupBy("file_path", "line_no", "field")
            .agg(F.max_by(F.struct("new_value", "edited_at", "edit_id"), order).alias("w"),
                 F.count(F.lit(1)).alias("edits"))
            .select("file_path", "line_no", "field", "w.new_value", "w.edited_at", "w.edit_id",
                    "edits"))


def typed_edit_value(field: str, value: Column) -> Column:
    """An edit's text as the journal field's type; unparseable numbers and booleans give NULL."""
    t = MANUAL_TYPES[field]
    if t == "string":
        return value
    if t == "boolean":
        return parse_bool(value)
    return value.try_cast(t)


def edits_by_line(winners: DataFrame) -> DataFrame:
    """Pivot the winning edits to one row per export line.

    For each field, `<field>` holds the typed winning value and `_set_<field>` whether the field
    has a winning edit at all (a NULL winning value clears the field).
    """
    aggs = []
    for f in MANUAL_FIELDS:
        hit = F.col("field") == f
        aggs.append(F.max(F.when(hit, typed_edit_value(f, F.col("new_value")))).alias(f))
        aggs.append(F.max(F.when(hit, F.lit(True))).alias(f"_set_{f}"))
    return winners.groupBy("file_path", "line_no").agg(*aggs)


def apply_edits(annotations: DataFrame, by_line: DataFrame, as_of: dt.datetime | Column
                ) -> DataFrame:
    """Patch annotations with pivoted winning edits; matched rows get `updateDate = as_of`.

    A field with a winning edit takes its value, even NULL; other fields keep theirs.
    """
    e = by_line.select(F.col("file_path").alias("_e_file"), F.col("line_no").alias("_e_line"),
                       *[F.col(f).alias(f"_e_{f}") for f in MANUAL_FIELDS],
                       *[F.col(f"_set_{f}").alias(f"_e_set_{f}") for f in MANUAL_FIELDS])
    joined = annotations.join(
        e, (annotations["source_file"] == e["_e_file"]) & (annotations["line_no"] == e["_e_line"]),
        "left")
    matched = F.col("_e_file").isNotNull()
    out = []
    for c in annotations.columns:
        if c in MANUAL_FIELDS:
            expr = F.when(F.coalesce(F.col(f"_e_set_{c}"), F.lit(False)), F.col(f"_e_{c}")) \
                .otherwise(F.col(c))
        elif c == "updateDate":
            expr = F.when(matched, _clock(as_of)).otherwise(F.col(c))
        else:
            expr = F.col(c)
        out.append(expr.cast(dict((f.name, f.dataType) for f in annotations.schema.fields)[c])
                   .alias(c))
    return joined.select(*out)
