"""Comparing all members of a group with each other without one task per group.

A large group is cut into blocks, and every two blocks meet in a cell of their
own.  Cells are small, so any number of them fits into a task, and pairs of
members never leave the task that compares them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Members in a block, about.
BLOCK = 256
CELL = ["low", "high"]


def in_blocks(members: DataFrame, key: str, member: str, leading: Column | None = None, weight: Column | None = None) -> DataFrame:
    """Give every row of a group of two or more its ``block`` and a copy for each cell (``low``, ``high``) it is in.

    ``key`` names the group and ``member`` tells its rows apart.  With
    ``leading``, only pairs with at least one leading row meet.  A row takes
    the room of ``weight`` members in its block, one by default.
    """
    members = members.withColumns({"_leads": F.lit(True) if leading is None else leading, "_weight": F.lit(1) if weight is None else weight})
    sizes = (
        members.groupBy(key).agg(F.expr("sum(_weight) filter (where _leads)").alias("_leading"), F.sum("_weight").alias("_all"), F.count("*").alias("_size"))
        .filter("_leading > 0 and _size > 1")
        .select(key, F.expr(f"int(ceil(_leading / {BLOCK}))").alias("_first"), F.expr(f"int(ceil((_all - _leading) / {BLOCK}))").alias("_rest"))
    )
    place = F.xxhash64(member)
    return (
        members.join(sizes, key)
        .withColumn("block", F.when(F.col("_leads"), F.pmod(place, "_first")).otherwise(F.col("_first") + F.pmod(place, F.greatest("_rest", F.lit(1)))).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.when(F.col("_leads"), F.col("_first") + F.col("_rest") - 1).otherwise(F.col("_first") - 1))))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
        .drop("_leads", "_weight", "_first", "_rest", "_other")
    )


def by_cell(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each cell together."""
    return rows.repartition(key, *CELL).sortWithinPartitions(key, *CELL)


def whole_cells(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no cell is cut."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        last = (rows[[key, *CELL]] == rows[[key, *CELL]].iloc[-1]).all(axis=1).to_numpy()
        rest = rows[last]
        if not last.all():
            yield rows[~last]
    if rest is not None:
        yield rest


def cell_pairs(rows: pd.DataFrame, key: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs that meet in the cells of ``rows``, by their distance."""
    group, low, high, block = (rows[c].to_numpy() for c in (key, *CELL, "block"))
    cell = np.r_[0, np.cumsum((np.diff(group) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))]
    for apart in range(1, len(rows)):
        a = np.flatnonzero(cell[apart:] == cell[:-apart])
        if not len(a):
            break
        a = a[(low[a] == high[a]) | (block[a] != block[a + apart])]
        yield a, a + apart
