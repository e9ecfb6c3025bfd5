"""Import jobs: export lines to the ledger, prices onto annotations, hand edits into the journal.

`imported_transactions` is the pure form: what importing every matching file into an empty
ledger yields, as one lazy plan (one scan, one shuffle on the duplicate key). `import_exports`
is the stateful form that keeps a `Ledger`: it stages the batch once to a table, then appends
rejects, raw records, transactions and annotations, prices new candidates and logs the files,
each write anti-joined against what is stored so that any rerun is harmless. `withdraw_exports` is
its reverse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradebook.ledger import EDIT_BUCKETS, Ledger
from tradebook.operators import annotations as ann
from tradebook.operators.dedupe import (
    RAW_KEY,
    TYPED_KEY,
    first_file_rows,
    mark_first_file_rows,
    unseen_rows,
    with_transaction_ids,
)
from tradebook.operators.staging import (
    DEFAULT_GLOB,
    GATHERED_BY,
    gather_records,
    matching_files,
    normalize_transactions,
    parse_records,
    reject_reason,
    stamp_import,
    trade_month,
    typed_fields,
    valid_records,
    validate_export,
)
from tradebook.functions import key_id, parse_trade_time
from tradebook.functions.keys import render_value
from tradebook.functions.parse import wall_clock
from tradebook.schemas import FIELDS
from tradebook.sources.exports import file_listing, lines_with_arrival

STAGES = ["files", "staged", "rejected", "archived", "added", "duplicates", "seeded", "priced"]


def _clock(as_of: dt.datetime) -> Column:
    return wall_clock(as_of)


def validated_records(lines: DataFrame, files: DataFrame, as_of: dt.datetime,
                      glob: str = DEFAULT_GLOB) -> DataFrame:
    """Records of matching files, stamped, with `received_at` and `reason` (NULL if valid)."""
    arrived = lines_with_arrival(matching_files(lines, glob), files)
    return stamp_import(validate_export(parse_records(arrived)), as_of)


def _is_valid():
    return F.col("reason").isNull()


def typed_records(validated: DataFrame) -> DataFrame:
    """Typed fields and trade month of every validated record (rejects still marked)."""
    typed = normalize_transactions(validated)
    return typed.withColumn("trade_month", trade_month(F.col("Date")))


def imported_transactions(lines: DataFrame, files: DataFrame, as_of: dt.datetime,
                          glob: str = DEFAULT_GLOB) -> DataFrame:
    """Every transaction an import of all matching files into an empty ledger creates.

    Columns: id, occurrence, trade_month, received_at, the import columns and the typed fields.
    """
    typed = typed_records(validated_records(lines, files, as_of, glob))
    firsts = first_file_rows(typed, TYPED_KEY, valid=_is_valid()).drop("reason")
    return with_transaction_ids(firsts)


def archived_records(lines: DataFrame, files: DataFrame, as_of: dt.datetime,
                     glob: str = DEFAULT_GLOB) -> DataFrame:
    """Every record an empty raw archive takes: the first file's copies of each raw text."""
    validated = validated_records(lines, files, as_of, glob)
    return first_file_rows(validated, RAW_KEY, valid=_is_valid()).drop("occurrence", "reason")


def _months(df: DataFrame) -> list:
    """The distinct trade months of a batch, a short list bounded by the calendar.

    The ledger tables are partitioned by month and a key never spans months, so reading only
    these partitions of the stored history is exact.
    """
    return [r[0] for r in df.select("trade_month").distinct().collect()]


def _in_months(df: DataFrame, months: list) -> DataFrame:
    return df.filter(F.col("trade_month").isin(months)) if months else df.limit(0)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def _n(obs: Observation) -> int:
    return int(obs.get.get("n", 0) or 0)


def staged_records(lines: DataFrame, new_files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every line of the new files, parsed, validated and stamped, with its month and key ids.

    The header line stays, with the reason `header`, so that one pass over the lines also gives the
    size of every file. `line` is kept for records that are not valid.

    The lines are shuffled once, before they are parsed, so that equal records meet: `first_text`
    and `occurrence` then mark what the archive and the transactions take (see
    `mark_first_file_rows`), and every month lies in few files.
    """
    records = parse_records(gather_records(lines_with_arrival(lines, new_files)), with_header=True)
    # Every value is read once, in a step of its own, as the keys use it twice. The keys stand beside
    # the validation: Spark compiles a step with higher-order functions in small pieces, and alone the
    # code of the keys grows too long to be compiled.
    texts = [f"_text_{f}" for f in FIELDS]
    read = stamp_import(records, as_of).select(
        "*", trade_month(parse_trade_time(F.col("Date"))).alias("trade_month"),
        *[render_value(value).alias(text) for value, text in zip(typed_fields(), texts)])
    keyed = read.select(
        "*", reject_reason().alias("reason"), F.octet_length("line").alias("line_bytes"),
        key_id([F.col(c) for c in RAW_KEY]).alias("raw_id"),
        key_id([F.col(c) for c in ["AccountID", *texts]]).alias("key_id")).withColumn(
        "reason", F.when(F.col("line_no") == 1, F.lit("header")).otherwise(F.col("reason")))
    keyed = keyed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return mark_first_file_rows(keyed.drop("_vals", "n_fields", *texts), GATHERED_BY, _is_valid()).drop(
        *GATHERED_BY)


def _arrived_before(files: DataFrame, logged: DataFrame) -> bool:
    """Whether one of the files arrived before a file that is already in the import log."""
    first = files.agg(F.min("received_at")).first()[0]
    last = logged.agg(F.max("received_at")).first()[0]
    return first is not None and last is not None and first <= last


def import_exports(ledger: Ledger, lines: DataFrame, files: DataFrame, as_of: dt.datetime,
                   bars: DataFrame | None = None, glob: str = DEFAULT_GLOB,
                   progress: Callable[[str, int], None] | None = None) -> dict[str, int]:
    """Import every matching file not yet in the import log; returns the stage counts.

    Order of writes: rejects, key holders, raw archive, transactions, annotations, prices, import
    log (last, so a file is only marked done once everything else is stored), run counts. The lines
    are read once. A file that arrived before one imported earlier takes over the keys they share,
    so the order of imports does not matter. `progress`, if given, is called with each stage's name
    and count right after its write.
    """
    report = progress or (lambda stage, n: None)
    spark = ledger.spark
    clock = _clock(as_of)
    logged = ledger.table("import_log")
    new_files = matching_files(files, glob).join(logged.select("file_path"), "file_path", "left_anti")

    # Parse and validate once; every later step reads this written table.
    staged = ledger.stage(staged_records(lines, new_files, as_of), "records")
    rejected = F.col("reason").isNotNull() & (F.col("line_no") > 1)

    stored_rejects = ledger.table("rejects").select("source_file", "line_no")
    new_rejects = (staged.filter(rejected)
                   .join(stored_rejects, ["source_file", "line_no"], "left_anti")
                   .select("source_file", "line_no", "reason", "line",
                           clock.alias("rejected_at")))
    rej_obs = Observation("rejected")
    ledger.append("rejects", new_rejects, rej_obs)
    report("rejected", _n(rej_obs))

    valid = valid_records(staged)
    months = _months(valid)
    held = _in_months(ledger.table("key_holders"), months).select("source_file", "line_no")
    ledger.append("key_holders", valid.join(held, ["source_file", "line_no"], "left_anti"),
                  gathered=True)

    raw_new = unseen_rows(valid.filter("first_text"),
                          _in_months(ledger.table("raw_archive"), months), ["raw_id"])
    raw_obs = Observation("archived")
    ledger.append("raw_archive", raw_new, raw_obs, gathered=True)
    report("archived", _n(raw_obs))

    txn_new = unseen_rows(valid.filter("occurrence IS NOT NULL"),
                          _in_months(ledger.table("transactions"), months), ["key_id"])
    txn_obs = Observation("added")
    ledger.append("transactions", with_transaction_ids(normalize_transactions(txn_new)), txn_obs,
                  gathered=True)
    report("added", _n(txn_obs))

    if _arrived_before(new_files, logged):
        recount_keys(ledger, months)
    waiting = bars is not None and not _in_months(ledger.table("annotations"), months).isEmpty()
    seeded, priced = _seed(ledger, as_of, months, bars)
    report("seeded", seeded)
    # New annotations have their prices already; older ones may still wait for theirs.
    priced += enrich_prices(ledger, bars, months) if waiting else 0
    report("priced", priced)

    listing = file_listing(staged.withColumnRenamed("source_file", "file_path"))
    counted = Observation("staged")
    log_rows = (new_files.join(listing, "file_path", "inner")
                .observe(counted, F.sum(F.col("records")).alias("n"))
                .select("file_path", "received_at", "size_bytes", "lines",
                        clock.alias("imported_at")))
    files_obs = Observation("files")
    ledger.append("import_log", log_rows, files_obs)
    report("files", _n(files_obs))
    ledger.drop_staged(staged)

    counts = {
        "files": _n(files_obs), "staged": _n(counted), "rejected": _n(rej_obs),
        "archived": _n(raw_obs), "added": _n(txn_obs), "seeded": seeded, "priced": priced,
    }
    counts["duplicates"] = counts["staged"] - counts["rejected"] - counts["added"]
    runs = spark.createDataFrame([(as_of, s, counts[s]) for s in STAGES],
                                 "run_at timestamp_ntz, stage string, n_rows long")
    ledger.append("import_runs", runs)
    return counts


def recount_keys(ledger: Ledger, months: list, without: DataFrame | None = None) -> None:
    """Let the first file that holds a key supply its rows, in the given trade months.

    All holders of a key agree in every field of it, so any stored row of the key has the values of
    the rows that its first holder supplies. Files listed in `without` (`source_file`) hold nothing.
    Annotations of transactions that moved to another line or vanished go; the caller seeds anew.
    """
    holders = _in_months(ledger.table("key_holders"), months)
    if without is not None:
        holders = holders.join(without, "source_file", "left_anti")
    for table, key in [("raw_archive", "raw_id"), ("transactions", "key_id")]:
        first = first_file_rows(holders.select("source_file", "line_no", "received_at", key), [key])
        stored = _in_months(ledger.table(table), months)
        values = stored.drop(*first.drop(key).columns).dropDuplicates([key])
        rows = values.join(first, key)
        rows = with_transaction_ids(rows) if table == "transactions" else rows
        ledger.replace_partitions(table, rows, months)
    lines = ["source_file", "line_no", "trade_month"]
    txns = _in_months(ledger.table("transactions"), months).select(
        F.col("id").alias("convertID"), *lines)
    kept = _in_months(ledger.table("annotations"), months).join(txns, ["convertID", *lines],
                                                                "left_semi")
    ledger.replace_partitions("annotations", kept, months)


def withdraw_exports(ledger: Ledger, files: DataFrame, as_of: dt.datetime,
                     bars: DataFrame | None = None) -> int:
    """Take imported files (`file_path`) back out, as if they had never arrived.

    A key that another imported file holds passes to the first of these; the others vanish. Moved
    transactions get a fresh annotation with the edits logged for their new line, and prices if
    `bars` are given. The log forgets the files last, so a withdrawal that stopped can be repeated.
    Returns the number of files withdrawn; files that were never imported change nothing.
    """
    log = ledger.table("import_log")
    gone = ledger.stage(log.join(files.select("file_path"), "file_path", "left_semi")
                        .select(F.col("file_path").alias("source_file")), "withdrawn")
    number = gone.count()
    if number:
        held = ledger.table("key_holders").join(gone, "source_file", "left_semi")
        months = _months(held)
        if months:
            recount_keys(ledger, months, gone)
            seed_annotations(ledger, as_of, months)
            if bars is not None:
                enrich_prices(ledger, bars, months)
            ledger.replace_partitions("key_holders", _in_months(
                ledger.table("key_holders"), months).join(gone, "source_file", "left_anti"), months)
        ledger.replace_partitions("rejects", ledger.table("rejects").join(
            gone, "source_file", "left_anti"))
        ledger.replace_partitions("import_log", ledger.table("import_log").join(
            gone, F.col("file_path") == F.col("source_file"), "left_anti"))
    ledger.drop_staged(gone)
    return number


def seed_annotations(ledger: Ledger, as_of: dt.datetime, months: list | None = None) -> int:
    """Give each stored transaction without an annotation its annotation row.

    Existing annotations are never touched, so `dte` stays frozen at the first seeding. Edits
    logged before their transaction existed are applied to the new rows. Returns rows added.
    """
    return _seed(ledger, as_of, months)[0]


def _seed(ledger: Ledger, as_of: dt.datetime, months: list | None,
          bars: DataFrame | None = None) -> tuple[int, int]:
    """`seed_annotations`, with prices if `bars` are given; the rows added and those priced."""
    txns = ledger.table("transactions")
    anns = ledger.table("annotations").select("convertID", "trade_month")
    if months is not None:
        txns, anns = _in_months(txns, months), _in_months(anns, months)
    todo = txns.join(anns, (txns["id"] == anns["convertID"])
                     & (txns["trade_month"] == anns["trade_month"]), "left_anti")
    if bars is not None:
        # The join with the bars scatters the months. Rows are brought together while they are
        # narrow: without the seeds' ids, and with their own id as bytes.
        needed = todo.select(F.unhex("id").alias("id"), "source_file", "line_no", "Type",
                             "InstrumentType", "Symbol", "Date", "Commissions", "Fees", "Value",
                             "ExpirationDate", "trade_month")
        priced_txns = (ann.with_prices(needed, bars).drop("Type", "InstrumentType", "Symbol", "Date")
                       .hint("rebalance", "trade_month"))
        seeds = ann.seed_rows(priced_txns.withColumn("id", F.lower(F.hex("id"))), as_of)
    else:
        seeds = ann.seed_rows(todo, as_of)
    pending = ann.edits_by_line(ann.latest_edits(
        ledger.table("edit_log").join(
            todo.select(F.col("source_file").alias("file_path"), "line_no"),
            ["file_path", "line_no"], "left_semi")))
    seeds = ann.apply_edits(seeds, pending, as_of)
    obs, priced = Observation("seeded"), Observation("priced")
    ledger.append("annotations", seeds.observe(priced, F.count("symClose").alias("n")), obs,
                  gathered=True)
    return _n(obs), _n(priced)


def enrich_prices(ledger: Ledger, bars: DataFrame, months: list | None = None) -> int:
    """Price every stored equity or option trade that still lacks prices; returns rows priced.

    Only the months holding newly priced rows are rewritten, so a second run writes nothing.
    """
    txns = ledger.table("transactions")
    anns = ledger.table("annotations")
    if months is not None:
        txns, anns = _in_months(txns, months), _in_months(anns, months)
    candidates = ann.price_candidates(txns, anns)
    priced, obs = _counted(ann.priced_rows(candidates, bars)
                           .select("id", "trade_month", *ann.PRICE_COLUMNS), "priced")
    priced = ledger.stage(priced, "priced")
    n = _n(obs)
    if n:
        touched = _months(priced)
        current = _in_months(ledger.table("annotations"), touched)
        ledger.replace_partitions("annotations", ann.update_prices(current, priced))
    ledger.drop_staged(priced)
    return n


def log_edits(ledger: Ledger, edits: DataFrame) -> DataFrame:
    """Append edits not yet logged (by edit_id) to the edit log; returns the given edits."""
    stored = ledger.table("edit_log").select("edit_id")
    bucket = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(EDIT_BUCKETS)).cast("int")
    ledger.append("edit_log", edits.join(stored, "edit_id", "left_anti")
                  .withColumn("bucket", bucket))
    return edits


def apply_journal_edits(ledger: Ledger, edits: DataFrame, as_of: dt.datetime) -> int:
    """Log the edits and rewrite the annotations of every line they touch.

    Winners are recomputed from the whole log for the touched lines, so edits may arrive in any
    order and any batching, and applying the same edits twice changes nothing. Edits naming
    lines without a transaction wait in the log until that transaction is seeded. Returns the
    number of annotations rewritten.
    """
    edits = ledger.stage(edits.select("edit_id", "file_path", "line_no", "edited_at", "field",
                                      "new_value"), "edits")
    log_edits(ledger, edits)
    lines = edits.select("file_path", "line_no").distinct()
    bucket = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(EDIT_BUCKETS)).cast("int")
    buckets = [r[0] for r in lines.select(bucket.alias("b")).distinct().collect()]
    log = ledger.table("edit_log").filter(F.col("bucket").isin(buckets))
    winners = ann.latest_edits(log.join(lines, ["file_path", "line_no"], "left_semi"))
    by_line = ledger.stage(ann.edits_by_line(winners), "edit_winners")
    txns = ledger.table("transactions").select("source_file", "line_no", "trade_month")
    hit = txns.join(by_line.select(F.col("file_path").alias("source_file"), "line_no"),
                    ["source_file", "line_no"], "left_semi")
    # Per touched month, how many of its transactions have edits: a list bounded by the calendar.
    per_month = {r[0]: r[1] for r in hit.groupBy("trade_month").count().collect()}
    if per_month:
        current = _in_months(ledger.table("annotations"), list(per_month))
        ledger.replace_partitions("annotations", ann.apply_edits(current, by_line, as_of))
    ledger.drop_staged(edits, by_line)
    return int(sum(per_month.values()))
