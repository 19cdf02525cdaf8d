import math

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "sheet_rows", "omni_customers", "omni_updates"]


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            if _missing(a) and _missing(b):
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
