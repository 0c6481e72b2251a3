"""Archiving CSV deliveries: text kept whole, columns by name, no file twice."""

from __future__ import annotations

import datetime as dt

from salescope.sources.archive import archive_deliveries

# Made-up deliveries: other column order, an extra column, a missing one, and
# values with commas, quotes, line breaks and spaces.
FIRST = ('transaction_id,customer_id,product_id,category,amount,timestamp\r\n'
         'T1,C1,P1," Books, ""old""\nand new ",12.50,2026-03-01 23:59:59\r\n'
         'T1,C1,P1," Books, ""old""\nand new ",12.50,2026-03-01 23:59:59\r\n'
         'T2,"",,Toys,"1,000.00",not-a-date\r\n')
SECOND = '"timestamp","note","amount","transaction_id","product_id","category"\n' \
         '"2026-03-02","x","7","T3","P2","Ünï"\n'


def test_archive_keeps_text_and_loads_each_file_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source, archive = f"file://{tmp_path}/in", f"file://{tmp_path}/archive"
    (tmp_path / "in" / "a.csv").write_text(FIRST, newline="")
    odd = " Books, \"old\"\nand new "
    march = dt.date(2026, 3, 1)
    first = [("T1", "C1", "P1", odd, "12.50", "2026-03-01 23:59:59", march)] * 2 + [
        ("T2", None, None, "Toys", "1,000.00", "not-a-date", None)]
    second = [("T3", None, "P2", "Ünï", "7", "2026-03-02", dt.date(2026, 3, 2))]

    def load():
        rows = archive_deliveries(spark, source, archive).drop("source_file").collect()
        return sorted(map(tuple, rows))

    assert load() == first
    assert load() == first
    (tmp_path / "in" / "b.csv").write_text(SECOND)
    assert load() == first + second
    assert load() == first + second


def test_only_the_days_asked_for_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(FIRST, newline="")
    days = archive_deliveries(spark, f"{tmp_path}/a.csv", f"{tmp_path}/archive")
    one = days.where("purchase_date = date'2026-03-01'")
    assert one.count() == 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_date" in plan
