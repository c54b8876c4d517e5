"""The piecewise running scan equals a plain per-key cumulative pass, for any bucketing."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running

ROW = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                st.one_of(st.none(), st.integers(-5, 100)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60), repeats=st.lists(st.integers(0, 59), max_size=10),
       width=st.integers(1, 7))
def test_running_matches_cumulative(spark, rows, repeats, width):
    data = [(i * 3, k, v) for i, (k, v) in enumerate(rows)]
    data += [data[j] for j in repeats if j < len(data)]  # redelivered copies
    df = spark.createDataFrame(data, "seq long, k string, v long")
    got = running(df, ["k"], ["seq"], [
        Agg("n", "count", F.lit(1)), Agg("s", "sum", F.col("v")), Agg("mx", "max", F.col("v")),
        Agg("mn_excl", "min", F.col("v"), inclusive=False), Agg("first_v", "first", F.col("v")),
        Agg("prev_v", "prev", F.col("v")),
    ], bucket=F.floor(F.col("seq") / F.lit(width * 3)), dedup_on="seq").toPandas()

    p = pd.DataFrame(sorted(set(data)), columns=["seq", "k", "v"]).sort_values("seq")
    exp = {}
    for k, g in p.groupby("k", sort=False):
        vals = list(g["v"])
        for i, seq in enumerate(g["seq"]):
            seen = [x for x in vals[: i + 1] if x is not None and x == x]
            before = [x for x in vals[:i] if x is not None and x == x]
            exp[seq] = (i + 1, sum(seen) if seen else None, max(seen) if seen else None,
                        min(before) if before else None, vals[0], vals[i - 1] if i else None)
    assert len(got) == len(exp)

    def norm(x):
        return None if x is None or x != x else int(x)

    for r in got.itertuples():
        e = exp[r.seq]
        assert (r.n, norm(r.s), norm(r.mx), norm(r.mn_excl), norm(r.first_v), norm(r.prev_v)) == \
            tuple(None if x is None or x != x else int(x) for x in e), (r, e)


def test_far_off_value_leaves_pieces_small(spark):
    from tidewater.operators.scan import order_buckets
    rows = spark.range(5000).selectExpr("id AS seq").union(spark.createDataFrame([(10**15,), (-10**12,)], "seq long"))
    pieces = rows.select("seq", order_buckets(rows, "seq", 500).alias("piece"))
    assert pieces.groupBy("piece").count().agg({"count": "max"}).first()[0] <= 1000
    in_order = [r.piece for r in pieces.orderBy("seq").collect()]
    assert in_order == sorted(in_order)
