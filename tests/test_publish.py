"""Publishing runs, cleaning in deliveries, audits without a run, reports and previews; all rows are made up for the tests."""

import json
import random
from collections import Counter

import pytest

from scour import RuleSet, clean_table
from scour.operators.nulls import Imputation
from scour.operators.profile import preview_rows
from scour.plans import publish
from scour.plans.audit import CleaningAudit
from scour.plans.clean import count_changes
from scour.plans.deliveries import clean_delivery
from scour.sources.csv import read_report, write_report, write_report_file
from tests.test_clean import boats, rules  # noqa: F401


def test_counts_without_a_run_are_those_of_the_run(boats, monkeypatch):
    result = clean_table(boats, rules())
    expected = result.audit
    expected.imputations = []
    monkeypatch.setattr("scour.plans.clean.plan_fills", None)
    assert count_changes(boats, rules()) == expected
    expected.date_details = {}
    assert count_changes(boats, rules(), dates=False) == expected
    assert count_changes(boats.where("false"), rules()).retention_rate == 0


def test_a_stopped_run_leaves_the_last_pair(spark, boats, tmp_path, monkeypatch):
    folder = str(tmp_path / "published")
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, folder)
    assert publish.publish_run(clean_table(boats, rules()), folder) == 1
    for step in ("write_report", "_write_manifest"):
        with monkeypatch.context() as stopped:
            stopped.setattr(publish, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                publish.publish_run(clean_table(boats.limit(3), rules()), folder)
        table, audit = publish.read_published(spark, folder)
        assert table.count() == audit["data_dimensions"]["final_rows"] == 4
    assert publish.publish_run(clean_table(boats.limit(3), rules()), folder) == 4
    table, audit = publish.read_published(spark, folder)
    assert table.count() == audit["data_dimensions"]["final_rows"] == 2


def test_rows_that_the_audit_does_not_count_are_not_published(spark, boats, tmp_path):
    result = clean_table(boats, rules())
    result.audit.final_rows += 1
    with pytest.raises(RuntimeError, match="4 rows were written"):
        publish.publish_run(result, str(tmp_path))


def test_three_deliveries_are_filled_with_the_values_of_all_rows(spark, tmp_path):
    draw = random.Random(9)
    fills = {"drop_rows_if_null": [], "impute_with_median": ["size", "price"], "impute_with_category": {}, "impute_with_mode": ["kind"]}
    given = RuleSet.from_config({"cols_to_drop": [], "date_cols": [], "null_handling_config": fills})
    rows, seen = [], []
    for delivery, (kinds, middle) in enumerate([("aab", 10), ("bbc", 500), ("bcc", 90_000)]):
        # Sizes and kinds differ between deliveries, so the values of one delivery alone would be wrong.
        new = [(delivery * 10_000 + i, draw.randrange(middle * 2), draw.random(), draw.choice(kinds)) for i in range(5000)]
        new += [(delivery * 10_000 + 9000, None, None, None)]
        again = rows[:50]
        rows += new
        df = spark.createDataFrame(new + again, "id long, size int, price double, kind string")
        for _ in range(2):  # the second time as after a failure
            result = clean_delivery(df, given, str(tmp_path / "state"), delivery)
            cleaned = {r.id: r for r in result.table.collect()}
            result.release()
            assert sorted(cleaned) == sorted(r[0] for r in new)
            seen.append(tuple(cleaned[delivery * 10_000 + 9000]))
        assert seen[-1] == seen[-2]
        filled = cleaned[delivery * 10_000 + 9000]
        for name, place in (("size", 1), ("price", 2)):
            values = sorted(r[place] for r in rows if r[place] is not None)
            below, up_to = sum(v < filled[name] for v in values), sum(v <= filled[name] for v in values)
            assert below - len(values) / 10_000 - 1 <= len(values) / 2 <= up_to + len(values) / 10_000 + 1
        assert filled.kind == Counter(r[3] for r in rows).most_common(1)[0][0]


def test_a_report_reads_back_with_its_order_and_script(spark, boats, tmp_path):
    renamed = boats.withColumnRenamed("Mooring", "Añadido")
    given = rules(null_handling_config={"drop_rows_if_null": ["BERTH"], "impute_with_category": {"Añadido": "Łódź ☂"}})
    audit = clean_table(renamed, given).audit
    write_report(spark, audit, str(tmp_path / "report"))
    (part,) = (tmp_path / "report").glob("part-*")
    text = part.read_text(encoding="utf-8")
    assert "Łódź ☂" in text and json.loads(text) == audit.summary() == read_report(spark, str(tmp_path / "report"))
    assert list(json.loads(text)) == list(audit.summary())


def test_preview_shows_the_smallest_ids_in_order(spark):
    df = spark.createDataFrame([(None, "é"), (9, "b"), (2, None), (5, "ñ"), (7, "x")], "id int, name string").repartition(3)
    assert [tuple(r) for r in preview_rows(df, "id", 3).collect()] == [(2, None), (5, "ñ"), (7, "x")]
    assert [r.id for r in preview_rows(df, "id", 9).collect()] == [2, 5, 7, 9, None]


def test_readable_report_replaces_the_last_one(spark, tmp_path):
    path = str(tmp_path / "report.json")
    fills = [Imputation("größe", "median", 1e17, 2), Imputation("farbe", "mode", "grün\n", 1)]
    for audit in (CleaningAudit(columns_dropped=["a", "b"], imputations=fills), CleaningAudit(imputations=fills)):
        write_report_file(spark, audit, path)
        with open(path, encoding="utf-8") as file:
            text = file.read()
        assert json.loads(text) == audit.summary()
        # The numbers aside, this is the layout of the standard library.
        assert text.replace("100000000000000000.0", "1e+17") == json.dumps(audit.summary(), indent=4, ensure_ascii=False)
