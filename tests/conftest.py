import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from drivescore.session import build_session

TABLES = ["fixes_train", "fixes_test", "fixes_city", "upload_lines", "boost_settings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "6g"}
    session = build_session("local[8]", shuffle_partitions=8, **conf)
    session.sparkContext.setLogLevel("ERROR")
    # The folder for job state comes from spark.checkpoint.dir when the
    # cluster names one; only an unconfigured local session gets its own.
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drivescore-test-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def undo_case_renames(df: pd.DataFrame) -> pd.DataFrame:
    """Give back names DuckDB suffixed with _1 because they equal another ignoring case."""
    names = list(df.columns)
    lowered = [c.lower() for c in names]
    out = []
    for i, c in enumerate(names):
        base = c[:-2]
        if c.endswith("_1") and base.lower() in lowered[:i] and base not in names:
            out.append(base)
        else:
            out.append(c)
    return df.set_axis(out, axis=1)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            vals = out[c].dropna()
            if len(vals) and isinstance(vals.iloc[0], (bool, np.bool_)):
                out[c] = out[c].astype("float")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6,
                     atol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, floats compared with tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    keys = []
    for c in a.columns:
        if a[c].dtype.kind in "fc":
            keys.append(c)
    strs = [c for c in a.columns if c not in keys]
    order = strs + keys

    def sort(df):
        tmp = df.copy()
        for c in keys:
            tmp[c] = pd.to_numeric(tmp[c], errors="coerce").round(6)
        return df.loc[tmp.sort_values(order, na_position="last", kind="mergesort").index] \
            .reset_index(drop=True)

    a, e = sort(a), sort(e)
    for c in a.columns:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        if a[c].dtype.kind in "fciu" or e[c].dtype.kind in "fciu":
            xf = pd.to_numeric(pd.Series(x), errors="coerce").to_numpy(dtype=float)
            yf = pd.to_numeric(pd.Series(y), errors="coerce").to_numpy(dtype=float)
            same_nan = np.isnan(xf) & np.isnan(yf)
            close = np.isclose(xf, yf, rtol=rtol, atol=atol) | same_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {xf[bad[:3]]} vs {yf[bad[:3]]}"
        else:
            xs = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in x]
            ys = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in y]
            assert xs == ys, f"column {c} differs"
