"""Severity bands of the map panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_band(metric: Column | str, cuts: Sequence[int]) -> Column:
    """Number of cuts the metric reaches (metric >= cut), from 0 to len(cuts).

    A value equal to a cut moves up, so with cuts 100, 1000, 5000, 10000 the
    value 99 gives 0, 100 gives 1 and 10000 gives 4. Negative values give 0.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    band = F.lit(0)
    for cut in cuts:
        band = band + (m >= F.lit(cut)).cast("int")
    return band.cast("int")
