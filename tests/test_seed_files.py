"""The lookup seeds from CSV files, with values made up to be hard to read."""

import pytest

from tradebook import jobs

VARIABLES = 'type,data\nreason, Hedge \nreason,"a, ""b"""\nstatus,\nreason,Öl\nreason, Hedge \n'
STRATEGIES = ('strategy,notes,approach,close,manage,url\r\n'
              'Wheel,"one\r\ntwo\nthree","say ""go"", now",\\N,"",\r\n'
              '" Öl ",,x , y,z,https://a.invalid\n')


def load(ledger, folder, variables, strategies):
    for name, text in [("v.csv", variables), ("s.csv", strategies)]:
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    jobs.load_seed_files(ledger, f"{folder}/v.csv", f"{folder}/s.csv")


def content(ledger):
    return {name: sorted((tuple(row) for row in ledger.table(name).collect()), key=repr)
            for name in ("variables", "strategies")}


def test_values_survive_and_a_repeated_name_stops_the_load(spark, workdir):
    ledger = jobs.new_ledger(spark)
    load(ledger, workdir, VARIABLES, STRATEGIES)
    loaded = content(ledger)
    assert loaded["variables"] == sorted([("reason", " Hedge "), ("reason", 'a, "b"'), ("status", ""),
                                          ("reason", "Öl"), ("reason", " Hedge ")], key=repr)
    assert loaded["strategies"] == sorted([
        ("Wheel", "one\ntwo\nthree", 'say "go", now', None, "", None),
        (" Öl ", None, "x ", " y", "z", "https://a.invalid")], key=repr)
    load(ledger, workdir, VARIABLES, STRATEGIES)
    assert content(ledger) == loaded
    with pytest.raises(ValueError, match="unique"):
        load(ledger, workdir, "type,data\nother,x\n", STRATEGIES.replace('" Öl', 'WHEEL,,,,,\r\n" Öl'))
    assert content(ledger) == loaded
    assert jobs.lookup_rows(ledger).count() == 7


def test_vocabulary_order_ignores_case_but_not_spaces(spark):
    words = spark.createDataFrame([("reason", w) for w in ["hedge", "Iron", " Hedge ", "Hedge", ""]],
                                  "type string, data string")
    rows = jobs.rp.list_variables(words).orderBy("position").collect()
    assert [row.data for row in rows] == ["", " Hedge ", "Hedge", "hedge", "Iron"]
