"""Broadcast only behind a size check.

A lookup side (rate table, per-file headers, partition offsets) is broadcast
when a bounded count proves it small; otherwise the join falls back to a
shuffle join, where adaptive query execution splits skewed keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a rate table that may be broadcast: roughly 100 MB of join side.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class SizedSide:
    """A small join side whose size has been checked."""

    df: DataFrame
    broadcast: bool

    @classmethod
    def of(
        cls, df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, materialize: bool = True
    ) -> "SizedSide":
        """Check the size of ``df``; with ``materialize``, compute it once first.

        Materializing writes the side to the shared checkpoint folder, so the
        check, every join that uses the side and any retry read the same rows
        instead of recomputing them.
        """
        if materialize:
            df = df.checkpoint(eager=True)
        # Counting at most max_rows + 1 rows bounds the cost of the check.
        n = df.limit(max_rows + 1).count()
        return cls(df, n <= max_rows)

    def side(self, df: DataFrame | None = None) -> DataFrame:
        """``df`` (default: the checked frame) with a broadcast hint when proven small.

        ``df`` must be derived from the checked frame by projection or filtering
        only, so the size bound still holds.
        """
        target = self.df if df is None else df
        return F.broadcast(target) if self.broadcast else target
