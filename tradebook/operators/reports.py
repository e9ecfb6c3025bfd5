"""Reports over the ledger: activity, costs, cash flow, coverage and data-quality summaries.

Each report is a grouped aggregation with map-side partial aggregation; none gathers a whole
account or symbol in one place, so a hot account or underlying only makes one group larger, not
one task slower.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions import account_from_filename, base_name
from tradebook.operators.annotations import clean_bars, commfee, valuecf
from tradebook.operators.ordering import with_position


def _is(col: str, value: str) -> Column:
    return F.lower(F.col(col)) == value


def _sum0(c: Column, dtype: str) -> Column:
    """A sum that skips NULL terms and is 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def month_of(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def monthly_account_costs(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("AccountID", month_of(F.col("Date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(_is("Type", "trade"), 1)).alias("trades"),
                 _sum0(F.col("Commissions"), "decimal(38,2)").alias("commissions"),
                 _sum0(F.col("Fees"), "decimal(38,2)").alias("fees"),
                 _sum0(commfee(), "decimal(38,2)").alias("commfee")))


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    money = _is("Type", "money movement")
    trade = _is("Type", "trade")
    return (transactions.groupBy("AccountID", month_of(F.col("Date")).alias("month"))
            .agg(_sum0(F.when(money, F.col("Value")), "decimal(38,2)").alias("money_movements"),
                 _sum0(F.when(trade, valuecf()), "decimal(38,2)").alias("trading"),
                 _sum0(F.when(~money & ~trade, F.col("Value")), "decimal(38,2)").alias("other"))
            .withColumn("net", (F.col("money_movements") + F.col("trading") + F.col("other"))
                        .cast("decimal(38,2)")))


def symbol_activity(transactions: DataFrame) -> DataFrame:
    trades = transactions.filter(_is("Type", "trade") & F.col("Symbol").isNotNull()
                                 & (F.col("Symbol") != ""))
    option = _is("InstrumentType", "equity option")
    equity = _is("InstrumentType", "equity")
    per_symbol = (trades.groupBy("Symbol")
                  .agg(F.count(F.lit(1)).alias("trades"),
                       F.count_distinct("AccountID").alias("accounts"),
                       _sum0(F.when(option, F.col("Quantity")), "decimal(38,0)")
                       .alias("option_contracts"),
                       _sum0(F.when(equity, F.col("Quantity")), "decimal(38,0)").alias("shares"),
                       _sum0(F.when(option, F.col("Value")), "decimal(38,2)")
                       .alias("option_premium"),
                       F.min("Date").alias("first_trade"), F.max("Date").alias("last_trade")))
    ranked = with_position(per_symbol, [F.col("trades").desc(), F.col("Symbol").asc()], "rank")
    return ranked.select("Symbol", "rank", "trades", "accounts", "option_contracts", "shares",
                         "option_premium", "first_trade", "last_trade")


def expiring_options(transactions: DataFrame, day: dt.date) -> DataFrame:
    """Option activity, per account, underlying and expiry, expiring in [day, day + 7]."""
    d = F.lit(day).cast("date")
    rows = transactions.filter(
        _is("InstrumentType", "equity option")
        & (F.col("Date") < F.date_add(d, 1).cast("timestamp_ntz"))
        & F.col("ExpirationDate").between(d, F.date_add(d, 7)))
    opened = F.col("Action").endswith("_TO_OPEN")
    closed = F.col("Action").endswith("_TO_CLOSE")
    return (rows.groupBy("AccountID", "UnderlyingSymbol", "ExpirationDate")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(opened, 1)).alias("opened"),
                 F.count(F.when(closed, 1)).alias("closed"),
                 _sum0(F.when(opened, F.col("Quantity")), "decimal(38,0)")
                 .alias("contracts_opened"),
                 _sum0(F.when(closed, F.col("Quantity")), "decimal(38,0)")
                 .alias("contracts_closed")))


def daily_account_activity(transactions: DataFrame) -> DataFrame:
    trade = _is("Type", "trade")
    symbol = F.when(trade & F.col("Symbol").isNotNull() & (F.col("Symbol") != ""),
                    F.col("Symbol"))
    return (transactions.groupBy("AccountID", F.to_date("Date").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(trade, 1)).alias("trades"),
                 F.count(F.when(trade & _is("InstrumentType", "equity option"), 1))
                 .alias("option_trades"),
                 _sum0(F.col("Value"), "decimal(38,2)").alias("value"),
                 F.count_distinct(symbol).alias("symbols")))


def late_arrivals(transactions: DataFrame, days: int = 30) -> DataFrame:
    lag = F.datediff(F.to_date("received_at"), F.to_date("Date"))
    return (transactions.withColumn("lag_days", lag.cast("int"))
            .filter(F.col("lag_days") > days)
            .select("source_file", "line_no", "AccountID", "Date", "received_at", "lag_days"))


def approx_distinct_symbols_by_account(transactions: DataFrame) -> DataFrame:
    """Trades and distinct traded symbols per account.

    The symbols are counted exactly: an estimate that errs by one is far off where they are few.
    """
    trades = transactions.filter(_is("Type", "trade") & F.col("Symbol").isNotNull()
                                 & (F.col("Symbol") != ""))
    return (trades.groupBy("AccountID", "Symbol").agg(F.count(F.lit(1)).alias("trades"))
            .groupBy("AccountID")
            .agg(F.sum("trades").alias("trades"),
                 F.count(F.lit(1)).cast("double").alias("symbols_estimate")))


def approx_value_quantiles_by_instrument(transactions: DataFrame, accuracy: int = 10000
                                         ) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of trade values per instrument type.

    Greenwald-Khanna summaries merge map-side; the rank error is at most n / accuracy.
    """
    trades = transactions.filter(_is("Type", "trade") & F.col("Value").isNotNull())
    q = F.percentile_approx("Value", [0.5, 0.9, 0.99], accuracy)
    return (trades.groupBy("InstrumentType")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("InstrumentType", "n",
                    F.col("q")[0].cast("decimal(38,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(38,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(38,2)").alias("p99")))


def rejects_by_file_and_reason(rejects: DataFrame) -> DataFrame:
    return (rejects.groupBy("source_file", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"),
                 F.min("line_no").cast("int").alias("first_line"),
                 F.max("line_no").cast("int").alias("last_line"))
            .select("source_file", "reason",
                    account_from_filename(base_name(F.col("source_file"))).alias("account"),
                    "rejects", "first_line", "last_line"))


def account_export_coverage(folder: DataFrame, files: DataFrame, late_days: int = 30
                            ) -> DataFrame:
    """How each account's export periods cover its history.

    `folder` is `scan_export_folder`'s output. Day counts come from expanding each period to its
    days and counting periods per (account, day); that aggregation spreads over days, so an
    account with many files is not gathered in one task.
    """
    f = (folder.filter(F.col("period_from").isNotNull() & F.col("period_to").isNotNull())
         .join(files.select("file_path", "received_at"), "file_path", "left"))
    per_file = (f.groupBy("account")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.min("period_from").alias("first_day"),
                     F.max("period_to").alias("last_day"),
                     F.count(F.when(F.datediff(F.to_date("received_at"), F.col("period_to"))
                                    > late_days, 1)).alias("late_files")))
    days = (f.filter(F.col("period_from") <= F.col("period_to"))
            .select("account", F.explode(F.sequence("period_from", "period_to")).alias("day"))
            .groupBy("account", "day").agg(F.count(F.lit(1)).alias("periods"))
            .groupBy("account")
            .agg(F.count(F.lit(1)).alias("covered_days"),
                 F.count(F.when(F.col("periods") >= 2, 1)).alias("overlap_days")))
    out = per_file.join(days, "account", "left")
    span = (F.datediff("last_day", "first_day") + 1).cast("long")
    covered = F.coalesce(F.col("covered_days"), F.lit(0)).cast("long")
    return out.select("account", "files", "first_day", "last_day",
                      covered.alias("covered_days"),
                      F.greatest(span - covered, F.lit(0)).cast("long").alias("gap_days"),
                      F.coalesce(F.col("overlap_days"), F.lit(0)).cast("long")
                      .alias("overlap_days"),
                      "late_files")


def price_coverage_by_symbol(candidates: DataFrame, bars: DataFrame) -> DataFrame:
    """Per candidate symbol: how many got prices, had no bar, or had a bar with no close."""
    b = clean_bars(bars).select(F.col("symbol").alias("_s"), F.col("bar_date").alias("_d"),
                                F.col("close").alias("_close"))
    c = candidates.withColumn("_day", F.to_date("Date"))
    j = c.join(b, (c["Symbol"] == b["_s"]) & (c["_day"] == b["_d"]), "left")
    has_bar = F.col("_d").isNotNull()
    usable = has_bar & F.col("_close").isNotNull() & ~F.isnan(F.col("_close"))
    return (j.groupBy("Symbol")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count(F.when(usable, 1)).alias("priced"),
                 F.count(F.when(~has_bar, 1)).alias("no_bar"),
                 F.count(F.when(has_bar & ~usable, 1)).alias("nan_close")))


def option_trades_with_underlying_close(priced: DataFrame) -> DataFrame:
    """Priced option trades beside the underlying's close, and whether they were in the money.

    `priced` holds transaction columns plus `symClose`.
    """
    cp = F.upper(F.col("CallPut"))
    rows = priced.filter(_is("InstrumentType", "equity option") & cp.isin("CALL", "PUT"))
    itm = F.when(cp == "CALL", F.col("symClose") > F.col("StrikePrice")) \
        .otherwise(F.col("symClose") < F.col("StrikePrice"))
    return rows.select("source_file", "line_no", "AccountID", "Symbol", "Date", "ExpirationDate",
                       "CallPut", "StrikePrice", "symClose", itm.alias("in_the_money"))


def resent_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Base names delivered under two or more paths, and whether all copies are identical.

    Copies are identical when every line number holds the same text in all of them. One
    aggregation per base name and line number tells, so no file is gathered whole.
    """
    named = files.select("file_path", "received_at",
                         base_name(F.col("file_path")).alias("base_name"))
    groups = (named.groupBy("base_name")
              .agg(F.count_distinct("file_path").alias("copies"),
                   F.min(F.struct("received_at", "file_path")).alias("first"))
              .filter(F.col("copies") >= 2))
    paths = named.join(groups, "base_name").select("file_path", "base_name", "copies").distinct()
    text = F.struct("line")  # compares a missing text like any other
    differing = (lines.join(paths, "file_path").groupBy("base_name", "line_no", "copies")
                 .agg(F.count_distinct("file_path").alias("holders"), F.min(text).alias("low"),
                      F.max(text).alias("high"))
                 .filter((F.col("holders") < F.col("copies")) | (F.col("low") != F.col("high")))
                 .select("base_name").distinct().withColumn("differs", F.lit(True)))
    return groups.join(differing, "base_name", "left").select(
        "base_name", "copies", F.col("first.file_path").alias("first_path"),
        F.col("first.received_at").alias("first_received"), F.isnull("differs").alias("identical"))


def daily_bars_quality(bars: DataFrame) -> DataFrame:
    """Per symbol: duplicate rows, unusable closes, NULL volumes and missing trading days.

    Trading days are weekdays on which any symbol has a bar. Missing days come from a running
    count of trading days over the calendar (a table with one row per day, bounded by the
    calendar), so no symbol is expanded day by day.
    """
    rows = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = (bars.groupBy("symbol", "bar_date", "high", "low", "close", "volume")
                     .agg(F.count(F.lit(1)).alias("_c"))
                     .groupBy("symbol").agg(F.sum(F.col("_c") - 1).alias("duplicate_rows")))
    weekday = ~F.dayofweek("bar_date").isin(1, 7)
    per_day = (bars.groupBy("symbol", "bar_date")
               .agg(F.max(F.isnan("close")).alias("_nan"),
                    F.max(F.col("volume").isNull()).alias("_nullvol")))
    per_symbol = (per_day.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("days"),
                       F.count(F.when(F.col("_nan"), 1)).alias("nan_close"),
                       F.count(F.when(F.col("_nullvol"), 1)).alias("null_volume"),
                       F.count(F.when(~F.dayofweek("bar_date").isin(1, 7), 1))
                       .alias("_weekday_days"),
                       F.min("bar_date").alias("first_day"),
                       F.max("bar_date").alias("last_day")))
    trading = bars.filter(weekday).select("bar_date").distinct().withColumn("_t", F.lit(1))
    bounds = bars.agg(F.min("bar_date").alias("lo"), F.max("bar_date").alias("hi"))
    calendar = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
                .join(trading, F.col("day") == F.col("bar_date"), "left")
                .select("day", F.coalesce(F.col("_t"), F.lit(0)).alias("_t"))
                .withColumn("_upto", F.sum("_t").over(
                    Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))))
    upto_last = calendar.select(F.col("day").alias("_l"), F.col("_upto").alias("_ul"))
    upto_first = calendar.select(F.col("day").alias("_f"), (F.col("_upto") - F.col("_t"))
                                 .alias("_uf"))
    q = (per_symbol.join(upto_last, per_symbol["last_day"] == upto_last["_l"], "left")
         .join(upto_first, per_symbol["first_day"] == upto_first["_f"], "left"))
    missing = (F.col("_ul") - F.col("_uf") - F.col("_weekday_days")).cast("long")
    return (q.join(rows, "symbol").join(distinct_rows, "symbol")
            .select("symbol", "rows", F.col("duplicate_rows").cast("long"), "days", "nan_close",
                    "null_volume", F.greatest(missing, F.lit(0)).alias("missing_days"),
                    "first_day", "last_day"))


def round_daily_bars(bars: DataFrame) -> DataFrame:
    from tradebook.functions import round_price, truncate_volume
    return clean_bars(bars).select(
        "symbol", "bar_date",
        round_price(F.col("high")).alias("high"), round_price(F.col("low")).alias("low"),
        round_price(F.col("close")).alias("close"),
        truncate_volume(F.col("volume")).alias("volume"))


def list_variables(variables: DataFrame) -> DataFrame:
    order = [F.lower("type"), F.lower("data"), F.col("type"), F.col("data")]
    return with_position(variables, order).select("position", "type", "data").orderBy("position")
