"""Builders of small export inputs shared by the tests."""

import datetime as dt

HEADER = ("Date,Type,Action,Symbol,Instrument Type,Description,Value,Quantity,Average Price,"
          "Commissions,Fees,Multiplier,Underlying Symbol,Expiration Date,Strike Price,Call or Put")

# A hand-written export, made up for the tests: option fills (two identical), an equity buy with
# thousands separators, a money movement with blank fields and `--`, lower-case type names with a
# comma in the strike, and a future with a `\N` commission.
EXPORT = [
    "2020-08-18T09:31:05-0500,Trade,SELL_TO_OPEN,ABC   200918P00050000,Equity Option,Sold 1 put,"
    "125.00,1,125.00,-1.00,-0.145,100,ABC,9/18/20,50,PUT",
    "2020-08-18T09:31:05-0500,Trade,SELL_TO_OPEN,ABC   200918P00050000,Equity Option,Sold 1 put,"
    "125.00,1,125.00,-1.00,-0.145,100,ABC,9/18/20,50,PUT",
    '2020-08-18T21:30:00-0500,Trade,BUY_TO_OPEN,XYZ,Equity,"Bought 1,000 shares","-12,340.00",'
    '"1,000",-12.34,0.00,-0.80,,,,,',
    "2020-08-19T08:00:00-0500,Money Movement,,,,Deposit,\"5,000.00\",0,,--,0.00,,,,,",
    "2020-08-19T10:00:00-0500,trade,BUY_TO_OPEN,BIG   210115C01250000,equity option,"
    'Bought 1 call,-900.00,1,-900.00,-1.00,-0.14,100,BIG,01/15/2021,"1,250.00",CALL',
    "2020-08-19T11:00:00-0500,Trade,BUY,/FUT,Future,Bought 1 future,0.00,1,0.00,\\N,-0.30,,,,,",
]

FILE_A = "inbox/2020-08-20/broker_transactions_x0001_2020-08-01_2020-08-20.csv"
AS_OF = dt.datetime(2020, 8, 20, 12, 0, 0)


def lines_rows(path, records, header=True):
    rows = [(path, 1, HEADER)] if header else []
    rows += [(path, i + 2, r) for i, r in enumerate(records)]
    return rows


def make_inputs(spark, files):
    """files: list of (path, received_at, records). Returns (lines, files) DataFrames."""
    lines, listing = [], []
    for path, received, records in files:
        lines += lines_rows(path, records)
        listing.append((path, received))
    return (spark.createDataFrame(lines, "file_path string, line_no int, line string"),
            spark.createDataFrame(listing, "file_path string, received_at timestamp_ntz"))
