"""Withdrawing files, importing them in any order and auditing a ledger, on made-up exports."""

import datetime as dt

import pytest
from helpers import AS_OF, EXPORT, FILE_A, make_inputs

from tradebook.ledger import Ledger
from tradebook.plans import importer
from tradebook.schemas import JOURNAL_EDITS

# The first export comes again without one of its two equal fills and with a broken line; a third
# file has only its header.
AGAIN = FILE_A.replace("inbox/", "again/")
EMPTY = "inbox/broker_transactions_x0001_2020-08-19_2020-08-19.csv"
FILES = [(FILE_A, dt.datetime(2024, 6, 1), EXPORT), (AGAIN, dt.datetime(2024, 6, 2), EXPORT[1:] + ["broken"]),
         (EMPTY, dt.datetime(2024, 6, 3), [])]
EDITS = [(1, FILE_A, 3, "STATUS ", "ok"), (2, AGAIN, 2, "status", "ok"), (3, AGAIN, 2, "colour", "red"),
         (4, AGAIN, 99, "status", "ok"), (5, "inbox/notes.csv", 2, "status", "ok"), (6, AGAIN, 7, "status", None),
         (7, FILE_A, 1, "notes", "x")]


def content(ledger):
    """Everything that an import leaves, without the clock of the rejects."""
    def rows(name, *drop):
        return sorted(map(repr, ledger.table(name).drop(*drop).collect()))
    return {name: rows(name, "rejected_at") for name in
            ["raw_archive", "transactions", "annotations", "key_holders", "rejects", "import_log"]}


def edits_of(spark):
    return spark.createDataFrame([(i, path, line, dt.datetime(2024, 7, 1), field, value)
                                  for i, path, line, field, value in EDITS], JOURNAL_EDITS)


def filled(spark, folder, *batches):
    ledger = Ledger(spark, folder).create()
    importer.log_edits(ledger, edits_of(spark))
    for batch in batches:
        importer.import_exports(ledger, *make_inputs(spark, batch), AS_OF)
    return ledger


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return filled(spark, f"{tmp_path_factory.mktemp('audits')}/ledger", FILES)


def test_withdrawn_file_leaves_no_trace(spark, workdir):
    ledger = filled(spark, f"{workdir}/all", FILES)
    first = spark.createDataFrame([(FILE_A,)], "file_path string")
    assert importer.withdraw_exports(ledger, first, AS_OF) == 1
    # The copy reports the fill once, and the edit of its line now reaches a transaction.
    assert ledger.table("transactions").count() == 5
    left = content(ledger)
    assert left == content(filled(spark, f"{workdir}/never", FILES[1:]))
    assert importer.withdraw_exports(ledger, first, AS_OF) == 0 and content(ledger) == left
    # With its last holder a key vanishes, and so does the month that held nothing else.
    assert importer.withdraw_exports(ledger, ledger.table("import_log").select("file_path"), AS_OF) == 2
    assert not any(content(ledger).values())


def test_order_of_imports_does_not_matter(spark, workdir, ledger):
    late = filled(spark, f"{workdir}/late", FILES[1:], FILES[:1])
    assert content(late) == content(ledger)
