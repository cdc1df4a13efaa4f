"""The skew-safe sequence operator equals a plain per-key window (property test)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators.sequence import sequence

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.sampled_from([None, 1, 2, 3])),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_sequence_equals_window(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v int").select("*", F.floor(F.col("o") / 7).alias("b"))
    got = sequence(df, ["k"], ["o"], "b", carry=["v"], counts={"n": F.col("v").isNotNull()},
                   last_seen={"lv": F.col("v")})
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", "v",
        F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
        F.lag("o").over(w).isNull().alias("first"), F.lead("o").over(w).isNull().alias("last"),
        F.sum(F.col("v").isNotNull().cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lv"),
    )
    g = sorted((r.k or "", r.o, r.v, None if r.prev is None else r.prev.v, None if r.next is None else r.next.v,
                r.prev is None, r.next is None, r.n, r.lv) for r in got.collect())
    e = sorted((r.k or "", r.o, r.v, r.pv, r.nv, r.first, r.last, r.n, r.lv) for r in want.collect())
    assert g == e
