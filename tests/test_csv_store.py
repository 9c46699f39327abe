"""Text survives the CSV exchange copy."""

from __future__ import annotations

import csv
import glob

from gridloom import jobs
from gridloom.session import new_run_dir
from gridloom.sources.csv_store import read_csv_table, write_csv_table


def test_text_comes_back_unchanged(spark):
    texts = ["plain", "  outer blanks ", "", None, 'a "quoted" word', "two\nlines", "comma, and \\ slash", '"', "\\"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = f"{new_run_dir(spark, 'csv-text')}/csv"
    write_csv_table(table, path)
    assert {r.id: r.text for r in read_csv_table(spark, path, table.schema).collect()} == dict(enumerate(texts))


def test_header_and_parts_make_one_csv_file(spark):
    path = f"{new_run_dir(spark, 'csv-header')}/csv"
    write_csv_table(spark.range(6).selectExpr("id", "id * 2 `double, id`").repartition(3), path)
    lines = [line for name in [f"{path}/header.csv", *sorted(glob.glob(f"{path}/part-*"))] for line in csv.reader(open(name))]
    assert lines[0] == ["id", "double, id"]
    assert sorted(lines[1:]) == [[str(i), str(2 * i)] for i in range(6)]


def test_round_trip_of_the_past_store_equals_its_input(spark, small):
    back, table = jobs.store_csv_roundtrip(spark, small), jobs.past_feature_table(spark, small)
    table = table.select(*back.columns)
    assert back.count() == table.count() > 0
    assert back.exceptAll(table).count() == 0
