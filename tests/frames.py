"""Comparison of a Spark result with an expected pandas frame, order-insensitive."""

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s)
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    key = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            key[c] = s.astype(float).round(8).fillna(-1e300)
        elif pd.api.types.is_datetime64_any_dtype(s):
            key[c] = s.fillna(pd.Timestamp.min)
        else:
            key[c] = s.astype(str)
    return key


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol=1e-9, atol=1e-10):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    cols = list(keys) if keys else list(a.columns)
    a = a.iloc[_sort_key(a).sort_values(cols).index.map(a.index.get_loc)].reset_index(drop=True)
    e = e.iloc[_sort_key(e).sort_values(cols).index.map(e.index.get_loc)].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            same = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
        else:
            same = (x.astype(object).where(x.notna(), None) == y.astype(object).where(y.notna(), None)) | (x.isna() & y.isna())
            same = same.to_numpy()
        bad = np.where(~same)[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first: {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
