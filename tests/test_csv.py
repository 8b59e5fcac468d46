"""CSV export and import lose nothing, for any text."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tidewatch.sources.csv_io import read_csv, write_csv

SCHEMA = "k int, s string, t timestamp_ntz, d date, x double"

ODD_TEXTS = ["NaN", "NA", "null", "NULL", " lead", "trail ", "\t", "a,b", 'q"uo"te', "line\nbreak",
             "cr\r\nlf", "\\", '""', "😀 emoji", "ｆｕｌｌ-width", "", None]
texts = st.one_of(
    st.none(),
    st.just(""),
    st.sampled_from(ODD_TEXTS),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
)
stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2100, 1, 1)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, stamps), min_size=1, max_size=25))
@example([(v, dt.datetime(2026, 12, 29, 23, 59, 59, 999999)) for v in ODD_TEXTS])
def test_round_trip_is_exact(spark, scratch, values):
    # Made-up values for the test, including blanks, quotes, line breaks and markers.
    rows = [(i, s, t, t.date() if t else None, float(i) / 3 if i % 2 else None) for i, (s, t) in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/csv-{uuid.uuid4().hex}"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
