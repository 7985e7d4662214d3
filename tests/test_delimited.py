from __future__ import annotations

import pytest

from phrasescope.sinks.files import write_delimited
from phrasescope.sources.files import read_delimited


@pytest.mark.parametrize("sep", [",", "\t"])
def test_carriage_returns_survive(spark, scratch, sep):
    rows = [("a\rb", 1.5), ("c\r\nd", 2.0), ('"q", \n', 3.25)]
    path = f"{scratch}/returns-{ord(sep)}"
    write_delimited(spark.createDataFrame(rows, "title string, rating double").coalesce(1), path, sep=sep)
    assert sorted(map(tuple, read_delimited(spark, path, "title string, rating double", sep=sep).collect())) == sorted(rows)
