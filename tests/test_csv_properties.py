"""CSV export and read-back are an exact round trip for arbitrary text."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from rentwise.sources.csv_export import read_csv_export, write_csv

# Any text except the NUL character, which the reader reserves as its null token.
texts = st.one_of(st.none(), st.just(""), st.text(alphabet=st.characters(blacklist_characters="\x00",
                                                                          blacklist_categories=("Cs",)),
                                                      max_size=12))
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                       T.StructField("b", T.StringType())])


@settings(max_examples=6, deadline=None, derandomize=True)
@given(st.lists(st.tuples(texts, texts), max_size=25))
def test_round_trip_is_exact(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    path = tempfile.mkdtemp(prefix="rentwise-csv-") + "/t"
    assert write_csv(spark.createDataFrame(rows, SCHEMA), path) == len(rows)
    back = sorted(tuple(r) for r in read_csv_export(spark, path, SCHEMA).collect())
    assert back == rows
