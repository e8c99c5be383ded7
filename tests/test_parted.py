"""Tables in parts: a change touches only the parts of its keys, and takes effect at once."""

import datetime as dt

from pyspark.sql import functions as F

from builders import invoice, invoices_df
from loanlens.plans.defaults import fpd_spd
from loanlens.sources import parted
from loanlens.sources.parted import PartedTables
from loanlens.streaming import reports

D = dt.date


def test_changes_take_effect_together(spark, scratch):
    tables = PartedTables(spark, scratch, parts=4)
    rows = spark.range(100).withColumn("v", F.lit(0))
    tables.add("a", rows, "id")
    tables.replace("b", rows.limit(5), "id", range(4))
    tables.commit("one")
    changed = PartedTables(spark, scratch)
    assert changed.parts == 4 and changed.has_change("one") and not changed.has_change("two")
    where = changed.parts_of(rows.where("id = 7"), "id")
    changed.replace("a", changed.read("a", where).where("id <> 7"), "id", where)
    changed.replace("b", rows.limit(0), "id", range(4))
    now = PartedTables(spark, scratch)
    assert (now.read("a").count(), now.read("b").count()) == (100, 5)  # Nothing shows before the commit.
    changed.commit("two")
    now = PartedTables(spark, scratch)
    assert (now.read("a").count(), now.read("b").count()) == (99, 0)


def test_many_small_additions_are_gathered(spark, scratch, monkeypatch):
    monkeypatch.setattr(parted, "MOST_FOLDERS", 2)
    for i in range(4):
        tables = PartedTables(spark, scratch, parts=2)
        tables.add("a", spark.range(i * 10, i * 10 + 10), "id")
        tables.commit(str(i))
    assert max(len(folders) for folders in PartedTables(spark, scratch).folders.values()) <= 2
    assert sorted(r.id for r in PartedTables(spark, scratch).read("a").collect()) == list(range(40))


def test_batch_of_one_contract_rewrites_one_part(spark, scratch):
    first = [invoice(i, i, 1, D(2024, 1, 10), "Paid", D(2024, 2, 1)) for i in range(200)]
    late = [invoice(900, 17, 2, D(2024, 2, 10), "Paid", D(2024, 1, 5))]
    seen = []
    for name, rows in (("a", first), ("b", late)):
        invoices_df(spark, rows).write.parquet(f"{scratch}/landing/{name}")
        reports.fpd_spd_streaming(spark, f"{scratch}/landing", f"{scratch}/report", f"{scratch}/cp", parts=8).awaitTermination()
        seen.append(PartedTables(spark, f"{scratch}/report").folders)
    before, after = ({part: folders for (table, part), folders in s.items() if table == reports.REPORT} for s in seen)
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    expected = fpd_spd(invoices_df(spark, first + late), sort=False)
    assert sorted(map(tuple, reports.read_report(spark, f"{scratch}/report").collect())) == sorted(map(tuple, expected.collect()))
