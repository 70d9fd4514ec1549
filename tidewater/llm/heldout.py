"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """True for the third of all ids that is kept for testing; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learnable(id_col: str) -> Column:
    """True for rows with an id outside the held-out third."""
    return F.col(id_col).isNotNull() & ~held_out(id_col)
