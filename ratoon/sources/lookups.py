"""Small dimension tables, stored in a single ``lookups`` table with ``kind`` as the discriminator column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratoon.operators.sizing import broadcast_if_small
from ratoon.sources.tables import Tables


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(col("kind") == kind)


def lookup(tables: Tables, kind: str, join_key: str, **columns: str) -> DataFrame:
    """Return the lookup rows for ``kind``, with ``id`` renamed to ``join_key``.

    Pass ``alias="column"`` to select and rename additional columns.
    """
    select_exprs = (
        col(column).alias(alias)
        for alias, column in {join_key: "id", **columns}.items()
    )
    return broadcast_if_small(
        filter_by_kind(tables["lookups"], kind).select(*select_exprs)
    )
