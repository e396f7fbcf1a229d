"""Rows in ascending id order, dealt to tasks in ranges of ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def range_bounds(df: DataFrame, key: str, ranges: int | None = None) -> np.ndarray:
    """Ids that cut the table into ``ranges`` parts of about the same number of rows.

    By default there are as many ranges as the session has shuffle partitions, so the usual setting sizes them.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    found = df.select(F.percentile_approx(key, steps, 20 * ranges)).first()[0] if steps else None
    return np.unique(np.array(found or [], np.int64))


def range_of(key: str, bounds: np.ndarray):
    """The range of an id, from 0; ids without a value come first."""

    @F.pandas_udf("int")
    def number(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in parts:
            at = np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64), "right")
            yield pd.Series(np.where(ids.isna(), 0, at).astype(np.int32))

    return number(F.col(key))
