"""Group consecutive rows of a time series into runs (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

LagFunction = Callable[[Column | str], Column]


def assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    continues_run: Callable[[LagFunction], Column],
) -> DataFrame:
    """Add ``run``, which numbers each key's runs from 1.

    ``continues_run`` takes a lag function and returns a condition that is true when the current row extends the
    previous row's run. Aggregate the input to one row per key and day or month first, so each window partition
    is bounded by the number of dates, even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)

    def lag(column: Column | str) -> Column:
        return F.lag(column).over(window)

    new_run_flag = when(lag(time_col).isNotNull() & continues_run(lag), 0).otherwise(1)
    return df.withColumn("run", new_run_flag).withColumn(
        "run", F.sum("run").over(window).cast("int")
    )
