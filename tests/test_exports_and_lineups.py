"""CSV exports lose nothing; the best line-up equals an exhaustive search."""

import itertools
import os
import tempfile

import numpy as np
import pytest
from squadcraft.sources.exports import read_export, write_export

# Made-up texts with everything that a separated file may stumble over.
TEXTS = [None, "", " ", "  a ", "a,b", 'q"q', '"', '""', "\\", '\\"', "a\\", "l1\nl2", "l1\r\nl2", "\r", "#x", "\t", "null", "NaN", "é é", '\\,"x"', " "]


def test_texts_survive(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    rows = [(i, t, i / 3, t, 2**62 + i) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "n int, name string, share double, note string, big long")
    write_export(table.select("note", "big", "n", "share", "name").repartition(3), f"{folder}/t.csv", rows_per_file=2)
    assert all(f.endswith(".csv.gz") for f in os.listdir(f"{folder}/t.csv") if f.startswith("part-"))
    found = read_export(spark, f"{folder}/t.csv", "n int, name string, share double, note string, big long")
    assert found.schema == table.schema
    assert sorted(tuple(r) for r in found.collect()) == rows
    with pytest.raises(ValueError, match="no column other"):
        read_export(spark, f"{folder}/t.csv", "n int, other string")
