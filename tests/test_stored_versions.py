"""Stored tables outlive a session, follow their input, and survive stopped or refused builds."""

import pytest
from gridmart.operators.staging import infer_types
from gridmart.plans import energy_spec as spec
from gridmart.plans import jobs
from gridmart.plans import warehouse as W
from gridmart.sources import store


def _panel(spark, folder, names, twh="1"):
    """A small made-up panel: one year for each country."""
    rows = [tuple({"country": n, "iso_code": f"C{i:02d}", "year": "2020", "population": "5", "gdp": "9", "solar_electricity": twh}.get(c)
                  for c in spec.PANEL_COLUMNS) for i, n in enumerate(names)]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.PANEL_COLUMNS)).write.mode("overwrite").parquet(f"{folder}/energy_panel.parquet")


def test_a_later_session_opens_the_published_build(spark, scratch):
    _panel(spark, scratch, ["Aa", "Bb"])
    first = W.warehouse_for(spark, scratch)
    W._OPEN.clear()  # a new session remembers nothing
    again = W.warehouse_for(spark, scratch)
    assert again is not first and again.root == first.root
    _panel(spark, scratch, ["Aa", "Bb", "Cc"])
    changed = W.warehouse_for(spark, scratch)
    assert changed.root != first.root and changed.dim_country().count() == 3


def test_an_unfinished_version_is_not_read(spark, scratch):
    store.replace_table(spark.range(3), scratch, "stg", "t")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.new_version(f"{scratch}/stg/t"))
    assert store.read_table(spark, scratch, "stg", "t").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, scratch, "stg", "missing")


def _deliveries(spark, folder, records):
    """A made-up delivery file of these records."""
    lines = [",".join(spec.USED_COLUMNS)] + [",".join([n, "ABC", str(y), "5", "9"] + ["1"] * 18) for n, y in records]
    spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string") \
        .write.mode("overwrite").parquet(f"{folder}/panel_csv_lines.parquet")


def test_a_refused_build_leaves_the_last_good_one(spark, scratch):
    _deliveries(spark, scratch, [("Aa", 2020), ("Aa", 2021)])
    census = {r[0]: r[1] for r in jobs.build_warehouse_from_csv(spark, scratch).collect()}
    assert census["dw.fact_energy_generation"] == 18
    folder = store.home(spark, "warehouse-csv", scratch)
    good = store.latest_version(spark, folder)
    _deliveries(spark, scratch, [("Aa", 2020), ("Aa", 2020), ("Bb", 2020)])
    with pytest.raises(jobs.PublishCheckFailed):
        jobs.build_warehouse_from_csv(spark, scratch)
    assert store.latest_version(spark, folder) == good
    wh = W.EnergyWarehouse(spark, good)
    assert {f"{layer}.{name}": wh.table(layer, name).count() for layer, name in wh.TABLES} == census


def test_a_number_with_a_line_end_is_text(spark):
    assert infer_types(spark.createDataFrame([("5\n",)], "a string")).first().inferred_type == "string"
    assert infer_types(spark.createDataFrame([("5.5\n",)], "a string")).first().inferred_type == "string"
