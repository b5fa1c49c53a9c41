"""Groups of items that often occur together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups counted in one pass over the sets, and sets compared with them at a time.
GROUPS, SETS = 1000, 1024


def counts_beside(sets: DataFrame, groups: list[list[int]], items: int, least: int) -> list[dict[int, int]]:
    """For each group: how many sets that hold all of it hold each item, where these are ``least`` or more.

    ``sets`` has ``items`` (numbers below the given one) and ``n``, how often the set occurs.
    """
    sizes = np.array([len(g) for g in groups])
    wanted = np.zeros((items, len(groups)), np.float32)
    for i, group in enumerate(groups):
        wanted[group, i] = 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(groups), items))
        for batch in batches:
            for at in range(0, len(batch), SETS):
                part = batch.iloc[at : at + SETS]
                held = np.zeros((len(part), items), np.float32)
                held[np.repeat(np.arange(len(part)), part["items"].map(len)), np.concatenate(part["items"].to_numpy())] = 1
                whole = (held @ wanted == sizes) * part["n"].to_numpy()[:, None]
                found += whole.T @ held
        group, item = np.nonzero(found)
        yield pd.DataFrame({"group": group, "item": item, "n": found[group, item].astype(np.int64)})

    counted = sets.mapInPandas(count, "group int, item int, n long").groupBy("group", "item").agg(F.sum("n").alias("n"))
    out: list[dict[int, int]] = [{} for _ in groups]
    for group, item, n in counted.where(F.col("n") >= least).collect():
        out[group][item] = n
    return out


def complete_groups(sets: DataFrame, items: int, total: int, least: int) -> Iterator[tuple[list[int], int]]:
    """Every group of items that ``least`` or more sets hold and to which no item can be added without losing a set.

    A group is first completed with the items that all its sets hold, then
    extended by one later item at a time.  If completing adds an item before the one it was
    extended by, the same group is reached another way and is dropped here, so
    each is found once and none of its parts needs to be tried.  The sets stay
    where they are; only groups and their counts come to the driver.
    """
    waiting: list[tuple[list[int], int]] = [([], -1)]
    while waiting:
        block, waiting = waiting[-GROUPS:], waiting[:-GROUPS]
        for (group, last), counts in zip(block, counts_beside(sets, [g for g, _ in block], items, least)):
            support = counts[group[0]] if group else total
            whole = sorted(i for i, n in counts.items() if n == support)
            if [i for i in whole if i < last] != [i for i in group if i < last]:
                continue
            if whole:
                yield whole, support
            waiting += [(sorted([*whole, i]), i) for i, n in counts.items() if i > last and n < support]
