"""Compare a Spark result with an independent DuckDB query over the same tables."""

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "reading_lines", "word_lines", "order_events", "measures", "broker_events"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object")
        elif s.dtype == object:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        out[c] = s
    return out


def frames_equal(spark_df, expected: pd.DataFrame, float_cols=(), rtol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: spark {len(got)} vs oracle {len(expected)}"
    g, e = _norm(got), _norm(expected)
    keys = [c for c in g.columns if c not in float_cols]
    g = g.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in g.columns:
        if c in float_cols:
            a, b = g[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
            assert np.allclose(a, b, rtol=rtol, equal_nan=True), c
        else:
            ga = g[c].astype(object).where(g[c].notna(), None).tolist()
            ea = e[c].astype(object).where(e[c].notna(), None).tolist()
            ga = [int(v) if isinstance(v, (np.integer,)) else v for v in ga]
            ea = [int(v) if isinstance(v, (np.integer,)) else v for v in ea]
            ga = [bool(v) if isinstance(v, np.bool_) else v for v in ga]
            ea = [bool(v) if isinstance(v, np.bool_) else v for v in ea]
            bad = [(i, x, y) for i, (x, y) in enumerate(zip(ga, ea)) if x != y]
            assert not bad, f"column {c}: {bad[:5]}"
