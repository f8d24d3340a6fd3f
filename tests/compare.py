"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 5)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_plain(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows(spark_pdf), rows(duck_pdf)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (i, j, ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (i, j, ra, rb)
            else:
                assert x == y, (i, spark_pdf.columns[j], ra, rb)
