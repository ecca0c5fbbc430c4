"""One column of the token-group matrix: a bounded group of shingle sets and their union. This runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailmark.llm.arrays import sizes_to_offsets

Batches = Iterator[pa.RecordBatch]

GROUP = "digests array<string>, roots array<int>, bounds array<int>, cells array<int>, union array<long>"
PROBE_SCHEMA = "group long, n_members long, root string, shingle long, indexed boolean, size long, reach long"
LINK_SCHEMA = "a string, b string, n_common long, n_either long"


class ShingleGroup(NamedTuple):
    """Member ``i`` holds the shingles ``union[cells[bounds[i] : bounds[i + 1]]]``; all these are ascending.

    ``roots[i]`` is the first member that it is connected to by links within the group.
    """

    digests: np.ndarray
    roots: np.ndarray
    bounds: np.ndarray
    cells: np.ndarray
    union: np.ndarray

    def members(self) -> list[np.ndarray]:
        return [
            self.cells[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def similar_to(
        self, query: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The members similar to a sorted set, with the sizes of their intersections and unions with it.

        No member has more in common with the query than the union has. Unless that much is enough,
        the members aren't looked at.
        """
        places = np.searchsorted(self.union, query).clip(max=len(self.union) - 1)
        places = places[self.union[places] == query]
        sizes = np.diff(self.bounds).astype(np.int64)
        if 100 * len(places) < percent * max(len(query), sizes.min()):
            return (np.zeros(0, np.int64),) * 3
        held = np.zeros(len(self.union), np.int64)
        held[places] = 1
        common = np.add.reduceat(held.take(self.cells), self.bounds[:-1])
        either = len(query) + sizes - common
        similar = np.flatnonzero(100 * common >= percent * either)
        return similar, common[similar], either[similar]


def _to_numpy_rows(column: pa.ListArray) -> list[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return [
        values[start:stop]
        for start, stop in pairwise(
            sizes_to_offsets(column.value_lengths().to_numpy()).tolist()
        )
    ]


def _iter_groups(column: pa.StructArray) -> Iterator[ShingleGroup]:
    return map(ShingleGroup, *map(_to_numpy_rows, column.flatten()))


def form_groups(batches: Batches, percent: int) -> Batches:
    """Turn the ``digests`` and ``sets`` of each ``group`` into the fields of a ``Group``."""
    for batch in batches:
        sets, groups = iter(_to_numpy_rows(batch["sets"].flatten())), []
        for digests in _to_numpy_rows(batch["digests"]):
            members = [next(sets) for _ in digests]
            union, cells = np.unique(np.concatenate(members), return_inverse=True)
            bounds = sizes_to_offsets([len(member) for member in members]).astype(
                np.int32
            )
            group = ShingleGroup(
                digests,
                np.arange(len(members), dtype=np.int32),
                bounds,
                cells.astype(np.int32),
                union,
            )
            for query in members[:-1]:
                joined = group.roots[group.similar_to(query, percent)[0]]
                group.roots[np.isin(group.roots, joined)] = joined.min()
                if not group.roots.any():
                    break
            groups.append(group)
        yield pa.record_batch(
            [batch["group"], *map(pa.array, zip(*groups))],
            ["group", *ShingleGroup._fields],
        )


def choose_probes(batches: Batches, percent: int) -> Batches:
    """The shingles by which the members of each group look for other groups, and by which they are found.

    Shingles are ordered by the number of groups that hold them. Two similar sets must share one among
    the first few of each: a longer stretch of the larger set and a shorter, ``indexed`` one of the
    smaller. Shingles that no other group holds use up these stretches but lead nowhere, so a passage
    that many documents share is a probe only for those that consist of little else.

    Two sets have nothing in common before their first common shingle, so its rank bounds their overlap.
    A probe's ``reach`` is the size of the largest set that can still be similar, and ``size`` that of
    the smallest member that it stands for.
    """
    for batch in batches:
        probes = []
        numbers = batch["group"].to_pylist()
        groups = _iter_groups(batch["content"])
        for number, group, shared, counts in zip(
            numbers,
            groups,
            _to_numpy_rows(batch["shared"]),
            _to_numpy_rows(batch["counts"]),
        ):
            holders = np.ones(len(group.union), np.int64)
            holders[np.searchsorted(group.union, shared)] = counts
            found = {}
            for cells, root in zip(group.members(), group.digests[group.roots]):
                size = len(cells)
                rarest = cells[np.argsort(holders[cells], kind="stable")][
                    : size * (100 - percent) // 100 + 1
                ]
                ranks = np.flatnonzero(holders[rarest] > 1)
                reaches = (size - ranks) * (100 + percent) // percent - size
                for shingle, reach in zip(
                    group.union[rarest[ranks]].tolist(), reaches.tolist()
                ):
                    indexed, smallest, furthest = found.get(
                        (root, shingle), (False, size, reach)
                    )
                    found[root, shingle] = (
                        indexed or reach >= size,
                        min(smallest, size),
                        max(furthest, reach),
                    )
            probes += [
                (number, len(group.digests), *probe, *bounds)
                for probe, bounds in found.items()
            ]
        if probes:
            yield pa.record_batch(
                list(map(list, zip(*probes))),
                [field.split()[0] for field in PROBE_SCHEMA.split(",")],
            )


def open_groups(batches: Batches, percent: int, every_link: bool) -> Batches:
    """The ``LINKS`` between the members of each group of ``queries`` and those of its ``target``.

    Unless ``every_link`` is asked for, links are between roots, and only those that connect something new.
    """
    for batch in batches:
        links = []
        for queries, target in zip(
            _iter_groups(batch["queries"]), _iter_groups(batch["target"])
        ):
            links += (_find_all_links if every_link else _find_spanning_links)(
                queries, target, percent
            )
            if len(links) > 100_000:
                yield _links_to_batch(links)
                links = []
        yield _links_to_batch(links)


def _links_to_batch(links: list[tuple]) -> pa.RecordBatch:
    fields = {
        "a": pa.string(),
        "b": pa.string(),
        "n_common": pa.int64(),
        "n_either": pa.int64(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(links, pa.struct(fields)))


def _find_all_links(
    queries: ShingleGroup, target: ShingleGroup, percent: int
) -> Iterator[tuple]:
    same = queries.digests[0] == target.digests[0]
    for query, cells in enumerate(queries.members()):
        for member, common, either in zip(
            *target.similar_to(queries.union[cells], percent)
        ):
            if not same or query < member:
                yield queries.digests[query], target.digests[member], common, either


def _find_spanning_links(
    queries: ShingleGroup, target: ShingleGroup, percent: int
) -> Iterator[tuple]:
    if len(queries.digests) > len(target.digests):
        queries, target = target, queries
    digests = np.concatenate([target.digests, queries.digests])
    parts = np.concatenate([target.roots, len(target.roots) + queries.roots])
    for query, cells in enumerate(queries.members(), len(target.roots)):
        for part in set(
            parts[target.similar_to(queries.union[cells], percent)[0]].tolist()
        ) - {parts[query]}:
            yield digests[parts[query]], digests[part], None, None
            parts[parts == part] = parts[query]
        if parts.min() == parts.max():
            return
