"""What an account holds and what it earned: matched share lots, month-end holdings, options held
to expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions import round_price
from tradebook.operators.annotations import commfee, valuecf
from tradebook.operators.running import in_ordered_parts, with_running

POSITION = ["AccountID", "Symbol"]
MONEY = "decimal(38,2)"
WHOLE = "decimal(38,0)"


def _is(column: str, *values: str) -> Column:
    return F.upper(F.col(column)).isin(*[value.upper() for value in values])


def share_of(amount: Column, part: Column, whole: Column) -> Column:
    """`amount * part / whole` in cents, computed exactly and then rounded half away from zero.

    Whole numbers and remainders are used, because a decimal quotient is itself rounded.
    """
    cents = F.try_multiply((F.abs(amount) * 100).cast(WHOLE), part).cast(WHOLE)
    rest = cents % whole
    quotient = ((cents - rest) / whole).cast(WHOLE) + F.when(rest * 2 >= whole, 1).otherwise(0)
    return (F.when(amount < 0, -quotient).otherwise(quotient) / 100).cast(MONEY)


def realized_share_gains(transactions: DataFrame) -> DataFrame:
    """Match every share sale to the purchases it closes, oldest first.

    One row per sale and purchase it draws on, and one without a purchase for shares sold beyond
    those held. All purchases of an account and symbol line up their shares in one row of numbers;
    so do the shares of all sales that were covered. A sale closes the purchases whose numbers it
    overlaps, and every overlap begins where one of the two begins. Running totals find the numbers
    and the partner at each beginning, so no position is gathered in one task or paired with itself.
    """
    trades = (transactions.filter(
        _is("Type", "trade") & _is("InstrumentType", "equity") & F.col("Symbol").isNotNull()
        & (F.col("Quantity") > 0) & _is("Action", "BUY_TO_OPEN", "SELL_TO_CLOSE"))
        .select(*POSITION, "Date", "source_file", "line_no", "Quantity", valuecf().alias("amount"),
                _is("Action", "SELL_TO_CLOSE").alias("sale")))
    order = ["Date", "sale", "source_file", "line_no"]
    quantity = F.col("Quantity")
    rows = in_ordered_parts(trades, POSITION, order)
    rows = with_running(rows, POSITION, order, F.sum,
                        bought=F.when(~F.col("sale"), quantity).otherwise(0).cast(WHOLE),
                        sold=F.when(F.col("sale"), quantity).otherwise(0).cast(WHOLE))
    # Shares sold so far that nothing covered: the furthest that sales ever ran ahead of purchases.
    ahead = (F.col("sold") - F.col("bought")).cast(WHOLE)
    rows = with_running(rows, POSITION, order, F.max, until=-1, furthest=ahead)
    before = F.greatest(F.col("furthest"), F.lit(0).cast(WHOLE))
    uncovered = F.when(F.col("sale"), F.greatest(ahead, before) - before).otherwise(0).cast(WHOLE)
    end = F.when(F.col("sale"), F.col("sold") - F.greatest(ahead, before)).otherwise(F.col("bought"))
    rows = rows.withColumns({"uncovered": uncovered, "end": end.cast(WHOLE)}).withColumn(
        "begin", (F.col("end") - quantity + F.col("uncovered")).cast(WHOLE)).drop("_part")

    order = ["begin", "sale", "source_file", "line_no"]
    place = F.struct("begin", "end", "source_file", "line_no", "Date", "amount", "Quantity")
    lots = in_ordered_parts(rows, POSITION, order)
    covered = with_running(lots.filter("begin < end"), POSITION, order, F.max,
                           lot=F.when(~F.col("sale"), place), out=F.when(F.col("sale"), place))
    shared = (F.least("lot.end", "out.end") - F.col("begin")).cast(WHOLE)
    matched = (covered.filter("lot IS NOT NULL AND out IS NOT NULL")
               .select(*POSITION, "lot", "out", shared.alias("quantity")).filter("quantity > 0"))
    open_ended = lots.filter("uncovered > 0").select(
        *POSITION, F.lit(None).cast(covered.schema["lot"].dataType).alias("lot"), place.alias("out"),
        F.col("uncovered").alias("quantity"))
    proceeds = share_of(F.col("out.amount"), F.col("quantity"), F.col("out.Quantity"))
    cost = -share_of(F.col("lot.amount"), F.col("quantity"), F.col("lot.Quantity"))
    return (matched.unionByName(open_ended)
            .select(F.col("out.source_file").alias("source_file"), F.col("out.line_no").alias("line_no"),
                    F.col("lot.source_file").alias("lot_file"), F.col("lot.line_no").alias("lot_line"),
                    *POSITION, F.col("lot.Date").alias("bought_at"), F.col("out.Date").alias("sold_at"),
                    "quantity", proceeds.alias("proceeds"), cost.cast(MONEY).alias("cost"))
            .withColumn("gain", (F.col("proceeds") - F.col("cost")).cast(MONEY)))


def latest_bars(days: DataFrame, bars: DataFrame) -> DataFrame:
    """The last bar with a usable close up to each day asked for.

    `days` has columns symbol and day; the result adds priced_on and close, rounded as stored, for
    pairs that have such a bar. A symbol's window holds one row per calendar day at most twice.
    """
    usable = bars.filter(F.col("close").isNotNull() & ~F.isnan("close")).select(
        "symbol", F.col("bar_date").alias("day"), F.lit(False).alias("asked"),
        F.struct(F.col("bar_date").alias("priced_on"), round_price(F.col("close")).alias("close"))
        .alias("bar")).dropDuplicates(["symbol", "day"])
    asked = days.select("symbol", "day").distinct().select(
        "symbol", "day", F.lit(True).alias("asked"), F.lit(None).cast(usable.schema["bar"].dataType)
        .alias("bar"))
    until = Window.partitionBy("symbol").orderBy("day", "asked")
    return (usable.unionAll(asked).withColumn("bar", F.last("bar", ignorenulls=True).over(until))
            .filter(F.col("asked") & F.col("bar").isNotNull()).select("symbol", "day", "bar.*"))


def option_results_at_expiry(transactions: DataFrame, bars: DataFrame) -> DataFrame:
    """What each opening option trade would have made if held to its expiry.

    The option settles at the last usable close from the trade's day to the expiry; trades expiring
    after the last day of `bars` are left out. Every symbol and expiry is looked up once.
    """
    last_day = bars.agg(F.max("bar_date")).first()[0]
    opened = transactions.filter(
        _is("Type", "trade") & _is("InstrumentType", "equity option") & _is("CallPut", "CALL", "PUT")
        & _is("Action", "BUY_TO_OPEN", "SELL_TO_OPEN")
        & (F.col("ExpirationDate") <= F.lit(last_day).cast("date")))
    expiries = opened.select(F.col("Symbol").alias("symbol"), F.col("ExpirationDate").alias("day"))
    bar = latest_bars(expiries.filter("symbol IS NOT NULL"), bars).select(
        F.col("symbol").alias("Symbol"), F.col("day").alias("ExpirationDate"), "priced_on", "close")
    held = opened.join(bar, ["Symbol", "ExpirationDate"], "left")
    in_time = F.col("priced_on") >= F.to_date("Date")
    held = held.withColumns({"settled_on": F.when(in_time, F.col("priced_on")),
                             "settle_close": F.when(in_time, F.col("close"))})
    gap = F.col("settle_close") - F.col("StrikePrice")
    gap = F.when(_is("CallPut", "PUT"), -gap).otherwise(gap)
    # `greatest` skips NULL, which here must stay NULL.
    worth = F.when(gap.isNotNull(), F.greatest(gap, F.lit(0))).cast(MONEY)
    value = F.try_multiply(F.try_multiply(worth, F.col("Quantity")), F.col("Multiplier")).cast(MONEY)
    value = F.when(_is("Action", "SELL_TO_OPEN"), -value).otherwise(value).cast(MONEY)
    return (held.withColumn("expiry_value", value)
            .select("source_file", "line_no", "AccountID", "Symbol", "ExpirationDate", "settled_on",
                    "settle_close", "expiry_value",
                    F.try_add(F.try_add(commfee(), F.col("Value")), F.col("expiry_value")).cast(MONEY)
                    .alias("result")))


def month_end_share_holdings(transactions: DataFrame, bars: DataFrame, until: dt.date) -> DataFrame:
    """The shares each account holds at every month end up to `until`, and what they are worth.

    Trades are first added up per month; each balance then stands until the month before the next
    change, so months without a trade appear too, and months without shares don't.
    """
    action = F.upper("Action")
    change = F.when(action.startswith("BUY"), F.col("Quantity")).when(
        action.startswith("SELL"), -F.col("Quantity"))
    monthly = (transactions.filter(_is("Type", "trade") & _is("InstrumentType", "equity")
                                   & (F.col("Symbol") != ""))
               .groupBy(*POSITION, F.last_day("Date").alias("month_end"))
               .agg(F.coalesce(F.sum(change), F.lit(0)).alias("change")))
    by_month = Window.partitionBy(*POSITION).orderBy("month_end")
    following = F.lead("month_end").over(by_month)
    last = F.least(F.add_months(F.trunc(following, "month"), -1), F.trunc(F.lit(until), "month"))
    first = F.trunc("month_end", "month")
    held = (monthly.withColumns({"shares": F.sum("change").over(by_month).cast(WHOLE), "last": last})
            .filter((F.col("shares") != 0) & (first <= F.col("last")))
            .select(*POSITION, "shares", F.explode(F.sequence(first, "last", F.expr("interval 1 month")))
                    .alias("month")).withColumn("month_end", F.last_day("month"))
            .filter(F.col("month_end") <= F.lit(until)))
    bar = latest_bars(held.select(F.col("Symbol").alias("symbol"), F.col("month_end").alias("day")), bars)
    bar = bar.select(F.col("symbol").alias("Symbol"), F.col("day").alias("month_end"), "priced_on",
                     "close")
    return (held.join(bar, ["Symbol", "month_end"], "left")
            .select(*POSITION, "month_end", "shares", "priced_on", "close",
                    F.try_multiply("shares", "close").cast(MONEY).alias("market_value")))
