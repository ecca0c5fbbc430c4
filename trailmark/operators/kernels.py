"""Executor-side Python kernels for operations that Spark's built-in functions lack or run slowly.

Spark handles partitioning and sorting; each function receives Arrow batches from one partition. The
module is pickled by value with the tasks, so executors need only NumPy, pandas and PyArrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

NO_EXPIRY = -(2**62)


def _column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def count_repeats(batches: Batches, depth: int, degrees: float) -> Batches:
    """Append ``repeats``, the number of the previous ``depth`` points within ``degrees`` of the current one.

    Rows must be sorted in trajectory order, with ``position`` starting at 1 in each trajectory.
    """
    lat = lng = np.zeros(depth)
    for batch in batches:
        lat = np.concatenate([lat[-depth:], _column_to_numpy(batch, "latitude")])
        lng = np.concatenate([lng[-depth:], _column_to_numpy(batch, "longitude")])
        position = _column_to_numpy(batch, "position")
        repeats = np.zeros(batch.num_rows, np.int32)
        for lag in range(1, depth + 1):
            same_lat = np.abs(lat[depth - lag : -lag] - lat[depth:]) < degrees
            same_lng = np.abs(lng[depth - lag : -lag] - lng[depth:]) < degrees
            repeats += same_lat & same_lng & (position > lag)
        yield batch.append_column("repeats", pa.array(repeats))


def distinct_per_batch(batches: Batches) -> Batches:
    """Deduplicate rows within each batch, as a cheap map-side step before a global distinct."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


class LookbackBuffer:
    """Retains each key's last ``depth`` points and the first point of each recent time bucket.

    That first point holds the bucket's total weight. ``roles`` names the time, tiebreaker and weight fields.
    A key's points are serialized into one binary value for both the shuffle and the state store.
    """

    def __init__(
        self,
        key: str,
        fields: list,
        roles: tuple[str, str, str],
        depth: int,
        bucket_ms: int,
        earlier: int,
    ):
        self.key = key
        self.point = np.dtype(fields)
        self.roles = roles
        self.depth = depth
        self.bucket_ms = bucket_ms
        self.buckets = earlier + 1

    def pack(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            keys, points = batch[self.key].dictionary_encode(), np.empty(
                len(batch), self.point
            )
            for name in self.point.names:
                points[name] = _column_to_numpy(batch, name)
            key_indices, points = self._context(keys.indices.to_numpy(), points)
            packed = [
                group.tobytes()
                for group in np.split(points, np.flatnonzero(np.diff(key_indices)) + 1)
            ]
            yield pa.record_batch(
                {"key": keys.dictionary, "points": pa.array(packed, pa.binary())}
            )

    def swap(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge the new points into the key's state and emit the previous state, if any."""
        previous_packed = [bytes(state.get[0])] if state.exists else []
        new_packed = [packed for pdf in pdf_iter for packed in pdf["points"].to_numpy()]
        points = np.frombuffer(b"".join(previous_packed + new_packed), self.point)
        state.update((self._context(np.zeros(len(points)), points)[1].tobytes(),))
        if previous_packed:
            yield pd.DataFrame({"key": key, "points": previous_packed})

    def unpack(self, batches: Batches) -> Batches:
        for batch in batches:
            packed = batch["points"].to_pylist()
            points = np.frombuffer(b"".join(packed), self.point)
            key_indices = np.repeat(
                np.arange(len(packed)),
                np.fromiter(map(len, packed), int) // self.point.itemsize,
            )
            fields = {
                name: np.ascontiguousarray(points[name]) for name in self.point.names
            }
            yield pa.record_batch({self.key: batch["key"].take(key_indices), **fields})

    def _context(
        self, key_indices: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def last_n_mask(sorted_keys: np.ndarray, n: int) -> np.ndarray:
            return (
                np.searchsorted(sorted_keys, sorted_keys, "right")
                - np.arange(len(sorted_keys))
                <= n
            )

        time, tiebreak, weight = self.roles
        order = np.lexsort((points[tiebreak], points[time], key_indices))
        key_indices = key_indices[order]
        points = points[order]
        bucket_starts = np.flatnonzero(
            np.append(
                True,
                (np.diff(key_indices) != 0)
                | (np.diff(points[time] // self.bucket_ms) != 0),
            )
        )
        totals = np.add.reduceat(points[weight], bucket_starts) * last_n_mask(
            key_indices[bucket_starts], self.buckets
        )
        points[weight] = 0
        points[weight][bucket_starts] = totals
        keep_mask = (points[weight] > 0) | last_n_mask(key_indices, self.depth)
        return key_indices[keep_mask], points[keep_mask]


def pass_cooldown(batches: Batches) -> Batches:
    """Drop alerts suppressed by the cooldown. Rows must be in series order; ``_opens`` marks each series' first row."""
    active_expiry = NO_EXPIRY
    for batch in batches:
        publish_mask = []
        columns = (
            _column_to_numpy(batch, name).tolist()
            for name in ("_opens", "_urgent", "_time", "_expiry")
        )
        for is_series_start, is_urgent, time, alert_expiry in zip(*columns):
            should_publish = is_series_start or is_urgent or time >= active_expiry
            if should_publish:
                active_expiry = alert_expiry
            publish_mask.append(should_publish)
        yield batch.filter(pa.array(publish_mask, pa.bool_()))


def cooldown_exits(moments: pa.Table) -> pa.Table:
    """Summarise one time slice of a series as a step function from incoming to outgoing cooldown expiry.

    An incoming expiry in ``(_entries[i - 1], _entries[i]]`` maps to ``_exits[i]``. One greater than
    the last bound suppresses every alert in the slice and is propagated unchanged.
    """
    moments = moments.sort_by([("_time", "ascending"), ("_id", "ascending")])
    time, is_urgent, expiry = (
        _column_to_numpy(moments, name) for name in ("_time", "_urgent", "_expiry")
    )
    num_rows = len(time)
    indices = np.arange(num_rows)
    urgent_indices = np.append(indices[is_urgent], num_rows)
    next_urgent = urgent_indices[np.searchsorted(urgent_indices, indices, side="right")]
    next_published = np.minimum(np.searchsorted(time, expiry), next_urgent)
    last_published = np.where(next_published < num_rows, next_published, indices)
    for _ in range(num_rows.bit_length()):
        last_published = last_published[last_published]

    max_start_index = np.searchsorted(time, _column_to_numpy(moments, "_max_entry")[0])
    start_indices = indices[: min(max_start_index, urgent_indices[0]) + 1]
    entries = np.where(is_urgent[start_indices], -NO_EXPIRY, time[start_indices])
    exits = expiry[last_published[start_indices]]
    is_step_end = np.append(exits[:-1] != exits[1:], True)
    summary = moments.slice(0, 1).drop_columns(
        ["_time", "_id", "_urgent", "_expiry", "_max_entry"]
    )
    summary = summary.append_column("_entries", pa.array([entries[is_step_end]]))
    return summary.append_column("_exits", pa.array([exits[is_step_end]]))


def cooldown_entries(summaries: Batches) -> Batches:
    """Scan each series' slice summaries in order and append the ``_expiry`` active at the start of each slice."""
    expiry = NO_EXPIRY
    for batch in summaries:
        incoming_expiries = []
        for is_series_start, entries, exits in zip(
            _column_to_numpy(batch, "_opens"), batch["_entries"], batch["_exits"]
        ):
            expiry = NO_EXPIRY if is_series_start else expiry
            incoming_expiries.append(expiry)
            step = int(np.searchsorted(entries.values.to_numpy(), expiry))
            expiry = exits[step].as_py() if step < len(exits) else expiry
        output_batch = batch.drop_columns(["_opens", "_entries", "_exits"])
        yield output_batch.append_column(
            "_expiry", pa.array(incoming_expiries, pa.int64())
        )


def local_components(batches: Batches) -> Batches:
    """Find the connected components of one partition's edges, labelling each node with its component's min-rank node."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.Table.from_batches(edge_batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    ranks = pa.chunked_array(edges["a_rank"].chunks + edges["b_rank"].chunks)
    nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)

    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})
