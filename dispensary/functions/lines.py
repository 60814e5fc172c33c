"""Sale lines joined to the product they name.

"Lines" throughout the library are ``invoice_items`` rows, each ``sale_id``
once, inner-joined to ``medicines`` on ``medicine_id``: lines naming no
product drop out. Joins use the id alone because ids are unique across stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_items(items: DataFrame, cols: Sequence[str], where=None, by: Sequence[str] = ()) -> DataFrame:
    """Sale lines, each ``sale_id`` once, restricted to ``cols`` and ``where``.

    Copies of a line are identical, so filtering and pruning before the
    de-duplication gives the same rows while letting the filter reach the
    Parquet scan and keeping the de-duplication shuffle narrow. ``by`` names the
    columns that the next step joins or groups by (see ``first_delivery``).
    """
    from dispensary.sources.tables import first_delivery

    df = items
    if where is not None:
        df = df.where(where)
    return first_delivery(df.select(*dict.fromkeys(["sale_id", *cols])), "sale_id", by)
