"""Property: distributed numbering equals a plain sort, for any rows and any number of ranges."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agroclimate.operators.ordering import with_positions

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["A", "B", "HOT", "é", ""])),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 9))
def test_positions_match_sorted_order(spark, rows, parts):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "k string, v int, i int")
    got = sorted((r.position, r.k, r.v) for r in with_positions(df, ["k", "v"], partitions=parts).collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))

    def key(kv):
        k, v = kv
        return (k is not None, (k or "").encode("utf-8"), v is not None, v or 0)
    assert [(k, v) for _, k, v in got] == sorted(rows, key=key)
