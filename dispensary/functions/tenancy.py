"""Restricting a table to one store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_to_store(df: DataFrame, store_id=None, on_missing: str = "all") -> DataFrame:
    """Rows of one store, or what a request without a store may see.

    With a ``store_id`` only that store's rows remain. Without one,
    ``on_missing='all'`` keeps every store (chain-wide reports) and
    ``on_missing='none'`` keeps nothing (screens that must not answer without
    a store); the empty result is planned as an empty relation, not a scan.
    """
    if store_id is not None:
        return df.where(F.col("store_id") == F.lit(store_id))
    if on_missing == "all":
        return df
    if on_missing == "none":
        return df.where(F.lit(False))
    raise ValueError(f"on_missing must be 'all' or 'none', not {on_missing!r}")
