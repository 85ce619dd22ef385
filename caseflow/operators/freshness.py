"""The snapshot freshness rule over a log of checks.

At each check the remote snapshot is reloaded when its Last-Modified time
is strictly newer than the stored stamp; the stamp only advances after a
load whose transfer completed. The stamp is therefore the running maximum
of the remote times of completed loads, which is computed as a blocked
prefix scan: a running maximum within each month of checks, plus the
maximum of all earlier months. No step gathers the whole log into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import http_date_epoch


def remote_epoch(log: DataFrame) -> DataFrame:
    """Add ``remote_epoch``: the header's time for a successful check, else NULL."""
    epoch = F.when(F.col("http_status") == 200, http_date_epoch("last_modified_header"))
    return log.withColumn("remote_epoch", epoch.cast("bigint"))


def freshness_decisions(
    log: DataFrame,
    order: tuple[str, ...] = ("checked_at", "fetch_id"),
    block: Column | None = None,
) -> DataFrame:
    """One decision per check: ``error``, ``load`` or ``skip``, with the stamp after it.

    Checks are taken in ``order``. The stamp starts at 0. ``block`` groups
    consecutive checks for the scan and must not decrease along ``order``;
    by default it is the calendar month of the first order column.
    """
    if block is None:
        block = F.date_trunc("month", F.col(order[0]))
    checks = remote_epoch(log).withColumn("_block", block)
    committed = F.when(F.col("transfer_ok") & F.col("remote_epoch").isNotNull(), F.col("remote_epoch"))
    checks = checks.withColumn("_committed", committed)

    w_in = Window.partitionBy("_block").orderBy(*order)
    before_in_block = F.max("_committed").over(w_in.rowsBetween(Window.unboundedPreceding, -1))
    upto_in_block = F.max("_committed").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = checks.select("*", before_in_block.alias("_before"), upto_in_block.alias("_upto"))

    # Maximum over all earlier blocks: one row per block, so this window is tiny.
    per_block = checks.groupBy("_block").agg(F.max("_committed").alias("_bmax"))
    w_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_block", F.max("_bmax").over(w_blocks).alias("_carry"))

    zero = F.lit(0).cast("bigint")
    stamp_before = F.greatest(F.coalesce(F.col("_carry"), zero), F.coalesce(F.col("_before"), zero))
    stamp_after = F.greatest(F.coalesce(F.col("_carry"), zero), F.coalesce(F.col("_upto"), zero))
    action = (
        F.when(F.col("remote_epoch").isNull(), F.lit("error"))
        .when(F.col("remote_epoch") > stamp_before, F.lit("load"))
        .otherwise(F.lit("skip"))
    )
    return scanned.join(carried, "_block").select(
        "fetch_id",
        "checked_at",
        "remote_epoch",
        action.alias("action"),
        stamp_after.cast("bigint").alias("stamp_after"),
    )
