"""Share lots, month-end holdings and options at expiry against plain loops over made-up trades."""

import calendar
import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tradebook.operators import holdings
from tradebook.schemas import DAILY_BARS, TRANSACTIONS

CENT = Decimal("0.01")


def trades(spark, rows):
    """Transactions from dicts; fields that are left out get the values of a plain share trade."""
    usual = {"AccountID": "a", "Type": "Trade", "InstrumentType": "Equity", "Symbol": "XYZ",
             "Commissions": Decimal(0), "Fees": Decimal(0), "source_file": "f"}
    full = [{**usual, "line_no": i + 2, **row} for i, row in enumerate(rows)]
    return full, spark.createDataFrame([[row.get(f.name) for f in TRANSACTIONS.fields] for row in full],
                                       TRANSACTIONS)


def costs(row):
    parts = [row.get(c) for c in ("Commissions", "Fees", "Value")]
    return None if None in parts else sum(parts)


def share(amount, part, whole):
    return None if amount is None else (amount * part / whole).quantize(CENT, ROUND_HALF_UP)


def match_lots(rows):
    """Go through every position trade by trade and take shares from a queue of purchases."""
    result, queues = [], {}
    wanted = [r for r in rows if r["Type"].lower() == "trade" and r["InstrumentType"].lower() == "equity"
              and r["Action"].upper() in ("BUY_TO_OPEN", "SELL_TO_CLOSE") and r["Symbol"] is not None
              and (r["Quantity"] or 0) > 0]
    for r in sorted(wanted, key=lambda r: (r["Date"], r["Action"].upper()[0] == "S", r["source_file"],
                                           r["line_no"])):
        queue = queues.setdefault((r["AccountID"], r["Symbol"]), [])
        if r["Action"].upper()[0] == "B":
            queue.append([r, r["Quantity"]])
            continue
        left = r["Quantity"]
        while left:
            lot, held = queue[0] if queue else (None, left)
            taken = min(left, held)
            proceeds = share(costs(r), taken, r["Quantity"])
            cost = share(costs(lot), taken, lot["Quantity"]) if lot else None
            cost = None if cost is None else -cost
            result.append((r["source_file"], r["line_no"], lot and lot["source_file"],
                           lot and lot["line_no"], int(taken), proceeds, cost,
                           None if None in (proceeds, cost) else proceeds - cost))
            left -= taken
            if lot and taken == held:
                queue.pop(0)
            elif lot:
                queue[0][1] -= taken
    return sorted(result, key=repr)


def gains(table):
    return sorted(((r.source_file, r.line_no, r.lot_file, r.lot_line, int(r.quantity), r.proceeds, r.cost,
                    r.gain) for r in holdings.realized_share_gains(table).collect()), key=repr)


def order(action, quantity, value, minute, **more):
    return {"Action": action, "Quantity": Decimal(quantity), "Value": Decimal(value),
            "Date": dt.datetime(2024, 1, 2, 10, minute), **more}


def test_one_sale_over_three_lots_and_one_beyond_the_holding(spark):
    rows, table = trades(spark, [
        order("BUY_TO_OPEN", 10, "-100", 0), order("BUY_TO_OPEN", 5, "-60", 1),
        order("BUY_TO_OPEN", 7, "-91", 2), order("SELL_TO_CLOSE", 18, "270", 3),
        order("SELL_TO_CLOSE", 10, "100", 4), order("BUY_TO_OPEN", 50, "-500", 5),
        order("SELL_TO_CLOSE", 3, "10", 6)])
    got = gains(table)
    assert got == match_lots(rows)
    assert [row[3:5] + row[7:] for row in got] == [
        (2, 10, Decimal(50)), (3, 5, Decimal(15)), (4, 3, Decimal(6)),
        (4, 4, Decimal(-12)), (None, 6, None), (7, 3, Decimal(-20))]


def test_shares_are_matched_like_in_a_loop(spark):
    rng = random.Random(1)
    rows, table = trades(spark, [order(
        rng.choice(["BUY_TO_OPEN", "sell_to_close", "SELL_TO_CLOSE", "buy_to_open", "OTHER"]),
        rng.choice([1, 1, 3, 7, 100, 0]), Decimal(rng.randrange(-9999, 9999)) / 100, rng.randrange(20),
        AccountID=rng.choice("ab"), Symbol=rng.choice(["X", "X", "X", "x", None]),
        Fees=rng.choice([None, *[Decimal("-0.07")] * 9]), source_file=rng.choice("fgh"))
        for _ in range(600)])
    want = match_lots(rows)
    assert gains(table.repartition(5)) == want and len(want) > 250


def test_division_rounds_once(spark):
    """0.00499999999 must not first become 0.005 and then a cent."""
    rows = [(Decimal(a), Decimal(b)) for a, b in [("0.01", 49999999999), ("0.01", 50000000000),
                                                  ("-0.01", 50000000000)]] + [(None, Decimal(1))]
    table = spark.createDataFrame(rows, "amount decimal(38,2), part decimal(38,0)")
    got = table.select(holdings.share_of(F.col("amount"), F.col("part"), F.lit(10 ** 11).cast("decimal(38,0)")))
    assert [row[0] for row in got.collect()] == [0, CENT, -CENT, None]


def bars_of(spark, closes):
    return spark.createDataFrame([(s, day, None, None, close, None) for s, day, close in closes],
                                 DAILY_BARS)


BARS = [("XYZ", dt.date(2024, 1, 31), 10.125), ("XYZ", dt.date(2024, 1, 31), 10.125),
        ("XYZ", dt.date(2024, 2, 28), 12.0), ("XYZ", dt.date(2024, 2, 29), float("nan")),
        ("XYZ", dt.date(2024, 6, 28), 20.0)]


def test_holding_that_goes_to_zero_and_comes_back(spark):
    def on(month, action, quantity, **more):
        return order(action, quantity, 0, 0, **{"Date": dt.datetime(2024, month, 9), **more})

    _, table = trades(spark, [
        on(1, "BUY_TO_OPEN", 10), on(1, "BUY", 5), on(3, "SELL_TO_CLOSE", 15), on(5, "Sell", 2),
        on(6, "ASSIGN", 9), on(1, "BUY_TO_OPEN", 1, Symbol="NEW"), on(8, "BUY", 1, Symbol=""),
        on(9, "BUY", 1)])
    got = holdings.month_end_share_holdings(table, bars_of(spark, BARS), dt.date(2024, 7, 31))
    rows = sorted((r.Symbol, r.month_end.month, int(r.shares), r.priced_on and r.priced_on.month, r.close,
                   r.market_value) for r in got.collect())
    assert rows == [("NEW", month, 1, None, None, None) for month in range(1, 8)] + [
        ("XYZ", 1, 15, 1, Decimal("10.12"), Decimal("151.80")), ("XYZ", 2, 15, 2, 12, 180),
        ("XYZ", 5, -2, 2, 12, -24), ("XYZ", 6, -2, 6, 20, -40), ("XYZ", 7, -2, 6, 20, -40)]


def test_option_expiring_on_a_day_without_a_bar(spark):
    def option(action, side, expiry, day=dt.datetime(2024, 2, 1, 21), **more):
        return order(action, 2, "100", 0, **{
            "InstrumentType": "equity option", "CallPut": side, "ExpirationDate": expiry, "Date": day,
            "StrikePrice": Decimal(11), "Multiplier": Decimal(100), "Fees": Decimal("-1"), **more})

    _, table = trades(spark, [
        option("BUY_TO_OPEN", "CALL", dt.date(2024, 3, 2)), option("SELL_TO_OPEN", "call", dt.date(2024, 3, 2)),
        option("SELL_TO_OPEN", "PUT", dt.date(2024, 3, 2)), option("BUY_TO_OPEN", "CALL", dt.date(2024, 2, 20)),
        option("BUY_TO_OPEN", "CALL", dt.date(2024, 7, 1)), option("SELL_TO_CLOSE", "CALL", dt.date(2024, 3, 2)),
        option("BUY_TO_OPEN", "CALL", dt.date(2024, 6, 28), StrikePrice=None)])
    got = holdings.option_results_at_expiry(table, bars_of(spark, BARS))
    feb, june = dt.date(2024, 2, 28), dt.date(2024, 6, 28)
    assert sorted((r.line_no, r.settled_on, r.settle_close, r.expiry_value, r.result)
                  for r in got.collect()) == [
        (2, feb, 12, 200, 299), (3, feb, 12, -200, -101), (4, feb, 12, 0, 99),
        (5, None, None, None, None), (8, june, 20, None, None)]


@pytest.mark.parametrize("until", [dt.date(2024, 3, 15), dt.date(2024, 3, 31)])
def test_only_whole_months_are_reported(spark, until):
    _, table = trades(spark, [order("BUY", 1, 0, 0)])
    got = holdings.month_end_share_holdings(table, bars_of(spark, BARS), until).collect()
    assert {r.month_end for r in got} == {
        dt.date(2024, m, calendar.monthrange(2024, m)[1]) for m in range(1, 4)
        if dt.date(2024, m, calendar.monthrange(2024, m)[1]) <= until}
