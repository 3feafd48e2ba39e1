"""Flows between units for publication: small counts are hidden, and so are totals that would reveal them.

The counts of a date are a table with a row for each origin and a column for each destination.
Seen as a network, people enter at an origin, go to a destination and leave; totals are the ways
in and out. A hidden value is uncertain if one more or one fewer person there can be made up for
along a circle of other hidden values, none of which falls below one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcensus.session import materialize

#: Counts below this are hidden.
SMALLEST_SHOWN = 5


def _circles(arcs: list[list[tuple[int, int]]], return_by_same: bool) -> np.ndarray:
    """A label for each node, equal for nodes that reach each other (Tarjan's strong components).

    ``arcs`` has each node's next nodes and the number of the edge to them. Unless
    ``return_by_same``, the edge that led to a node can't lead back.
    """
    order, low, label = [0] * len(arcs), [0] * len(arcs), np.full(len(arcs), -1)
    path, count = [], 0
    for root in range(len(arcs)):
        walk = [] if order[root] else [(root, -1, iter(arcs[root]))]
        while walk:
            node, came_by, rest = walk[-1]
            if not order[node]:
                count += 1
                order[node] = low[node] = count
                path.append(node)
            for after, edge in rest:
                if edge == came_by and not return_by_same:
                    continue
                if not order[after]:
                    walk.append((after, edge, iter(arcs[after])))
                    break
                if label[after] < 0:
                    low[node] = min(low[node], order[after])
            else:
                walk.pop()
                if walk:
                    low[walk[-1][0]] = min(low[walk[-1][0]], low[node])
                while low[node] == order[node] and label[node] < 0:
                    label[path.pop()] = node
    return label


def all_uncertain(start: np.ndarray, end: np.ndarray, count: np.ndarray) -> bool:
    """Whether every hidden value, an edge from ``start`` to ``end``, could be another one.

    A count of one can only grow, so its edge leads one way. An edge is on a circle if its ends
    reach each other and it isn't the only link between two parts of such a group.
    """
    n = int(max(start.max(), end.max())) + 1 if len(start) else 0
    arcs = [[] for _ in range(n)]
    for edge, (a, b, c) in enumerate(zip(start.tolist(), end.tolist(), count.tolist(), strict=True)):
        arcs[a].append((b, edge))
        if c > 1:
            arcs[b].append((a, edge))
    group = _circles(arcs, return_by_same=True)
    if (group[start] != group[end]).any():
        return False
    links = [[] for _ in range(n)]
    for edge, (a, b) in enumerate(zip(start.tolist(), end.tolist(), strict=True)):
        links[a].append((b, edge))
        links[b].append((a, edge))
    part = _circles(links, return_by_same=False)
    return bool((part[start] == part[end]).all())


def _needless_totals(values: pd.DataFrame) -> pd.DataFrame:
    """Of one date's hidden values, the ``open`` totals that can be shown after all.

    Totals are tried together and, where that reveals something, in halves, until no single one
    of those left can be shown.
    """
    origin, destination = pd.factorize(values["from_lau_id"])[0] + 1, pd.factorize(values["to_lau_id"])[0] + 1
    destination = np.where(destination > 0, destination + origin.max(), 0)
    total = (origin == 0) | (destination == 0)
    start, end = np.where(total, destination, origin), np.where(total, origin, destination)
    count, is_open = values["user_count"].to_numpy(), values["open"].to_numpy(dtype=bool)
    hidden, shown_more = np.ones(len(values), dtype=bool), True
    while shown_more and (hidden & is_open).any():
        shown_more, batches = False, [np.flatnonzero(hidden & is_open)]
        while batches:
            batch = batches.pop()
            hidden[batch] = False
            if all_uncertain(start[hidden], end[hidden], count[hidden]):
                shown_more = True
                continue
            hidden[batch] = True
            if len(batch) > 1:
                batches += np.array_split(batch, 2)
    return values.loc[~hidden, ["date", "from_lau_id", "to_lau_id"]]


def publishable_flows(flows: DataFrame, smallest: int = SMALLEST_SHOWN) -> DataFrame:
    """``date, from_lau_id, to_lau_id, user_count``: flows and their totals, null where hidden.

    ``flows`` has one count of at least one for each date and ordered pair of units. A total for
    each origin has no ``to_lau_id``, and one for each destination no ``from_lau_id``. All values
    below ``smallest`` are hidden. Counts from there on are shown; totals are too, unless that
    would leave some hidden value of the date only one possible number.

    One task settles the origin totals of a date. It holds the date's hidden values: at most one
    for each pair of units, however many events there are.
    """
    small = F.col("user_count") < smallest

    def totals(side: str) -> DataFrame:
        found = flows.groupBy("date", side).agg(F.sum("user_count").alias("user_count"), F.count_if(small).alias("n"), F.max(F.when(small, F.col("user_count"))).alias("most"))
        # A single small count, or several that are all one, would follow from the total.
        return found.withColumn("needed", small | (F.col("n") == 1) | F.coalesce(F.col("most") == 1, F.lit(False)))

    flows = materialize(flows.select("date", "from_lau_id", "to_lau_id", "user_count"))
    no_unit, never = F.lit(None).cast("string"), F.lit(False)
    origins = totals("from_lau_id").select("date", "from_lau_id", no_unit.alias("to_lau_id"), "user_count", (F.col("n") > 0).alias("hidden"), (~F.col("needed") & (F.col("n") > 0)).alias("open"))
    # With every origin's total hidden, a destination's other small counts can make up for a change.
    destinations = totals("to_lau_id").select("date", no_unit.alias("from_lau_id"), "to_lau_id", "user_count", F.col("needed").alias("hidden"), never.alias("open"))
    values = flows.select("*", small.alias("hidden"), never.alias("open")).unionByName(origins).unionByName(destinations)
    key = ["date", "from_lau_id", "to_lau_id"]
    shown = values.where("hidden").groupBy("date").applyInPandas(_needless_totals, values.select(*key).schema)
    shown = shown.select(*key, F.lit(None).cast("long").alias("user_count"), never.alias("hidden"))
    marked = values.select(*key, "user_count", "hidden").unionByName(shown).groupBy(*key).agg(F.max("user_count").alias("user_count"), F.every("hidden").alias("hidden"))
    return marked.select(*key, F.when(~F.col("hidden"), F.col("user_count")).alias("user_count"))
