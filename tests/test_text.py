"""Text exports: what is written comes back, and what can't be read is reported."""

import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chairside.sources.tables import Tables, read_table
from chairside.sources.text import as_text, load_outputs, typed_rows, write_text
from tests.support import data_dir, spark_rows


@pytest.mark.parametrize("name", ["customers", "bookings", "reviews"])
def test_tables_survive_an_export(spark, name):
    table, root = getattr(Tables(spark, data_dir("odd")), name), tempfile.mkdtemp(prefix="export-")
    write_text(as_text(table), os.path.join(root, f"{name}.csv"))
    back = read_table(spark, root, name, "csv")
    assert back.schema == table.schema
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(table), key=str)


def test_odd_texts(spark):
    # Made-up texts with everything that quoting has to keep.
    texts = [None, "", " ", '"', '""', "a,b", "two\nlines", "a\r\nb", "\r", "\\", '\\"', "\\N", " x ", "#x", "NULL", "💅 ß", "\t", "'", "a\n"]
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "texts")
    rows = spark.createDataFrame([(i, text, text) for i, text in enumerate(texts)], "id long, text string, last string")
    write_text(as_text(rows).coalesce(1), path)
    outputs = load_outputs(spark, path, rows.schema)
    assert sorted(map(tuple, outputs["rows"].collect())) == [(i, text, text, []) for i, text in enumerate(texts)]
    assert outputs["quarantine"].count() == 0


def test_unreadable_values(spark):
    schema = StructType.fromDDL("flag boolean, day date, at timestamp, price decimal(6,2), n int, ids array<bigint>")
    at = datetime(2024, 1, 2, 3, 4, 5, 600000, timezone.utc)
    cases = [
        (["1", "2024-02-29", "2024-01-02 03:04:05.6", "-12.5", "7", "[1, -2,30]"],
         (True, date(2024, 2, 29), at, Decimal("-12.50"), 7, [1, -2, 30], [])),
        (["false", None, "2024-01-02T05:04:05.600+02:00", "9999", "-1", "[ ]"], (False, None, at, Decimal(9999), -1, [], [])),
        (["yes", "2023-02-29", "2024-01-02", "1.234", "99999999999", "[1,x]"],
         (*[None] * 6, ["at", "day", "flag", "ids", "n", "price"])),
        (["", "", "", "", "", ""], (*[None] * 6, ["at", "day", "flag", "ids", "n", "price"])),
        ([None, "2024-1-2", None, "10000", "1.0", "[99999999999999999999]"], (*[None] * 6, ["day", "ids", "n", "price"])),
        ([None, None, None, "abc", None, '["1"]'], (*[None] * 6, ["ids", "price"])),
    ]
    records = spark.createDataFrame([text for text, _ in cases], ", ".join(f"{name} string" for name in schema.names))
    rows = [tuple(row) for row in typed_rows(records.coalesce(1), schema).withColumn("at", F.unix_micros("at")).collect()]
    expected = [(*row[:2], row[2] and int(row[2].timestamp() * 1_000_000), *row[3:]) for _, row in cases]
    assert rows == expected
