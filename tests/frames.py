"""Comparing Spark results with pandas frames, row order ignored."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else
                              (float(v) if hasattr(v, "as_tuple") else v))
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, float_tol: float = 1e-9) -> None:
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g = normalize(got).sort_values(list(got.columns), na_position="first").reset_index(drop=True)
    e = normalize(exp).sort_values(list(exp.columns), na_position="first").reset_index(drop=True)
    assert len(g) == len(e), (len(g), len(e))
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=float_tol, atol=float_tol, equal_nan=True)
        else:
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}"
