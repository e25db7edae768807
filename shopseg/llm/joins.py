"""Join large tables with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that are safe to hold on every executor and the driver.
BROADCAST_ROWS = 500_000


def counted(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast when its counted rows are few enough; otherwise joins shuffle as usual."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
