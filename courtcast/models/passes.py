"""Batch aggregations over cached RDDs from concurrent model fits into a single Spark job.

Spark schedules jobs sequentially, so thousands of short jobs take minutes regardless of data size.
With shared passes, concurrent fits need only as many jobs as the longest fit.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

import numpy as np
from pyspark import RDD

# Maximum number of partial sums to merge in one place; more require an intermediate shuffle.
_FAN_IN = 128

# Computes the partial sum for one partition.
PartitionAggregator = Callable[[Iterator], np.ndarray]


class _PassBarrier:
    """Blocks each aggregation request until every active fit has submitted one."""

    def __init__(self):
        self._lock, self._n_fits = Lock(), 0
        self._waiting: dict[Future, tuple[RDD, PartitionAggregator]] = {}

    def join(self) -> None:
        with self._lock:
            self._n_fits += 1

    def leave(self) -> None:
        with self._lock:
            self._n_fits -= 1
            self._run_if_complete()

    def total(self, rdd: RDD, aggregator: PartitionAggregator) -> np.ndarray:
        future = Future()
        with self._lock:
            self._waiting[future] = rdd, aggregator
            self._run_if_complete()
        return future.result()

    def _run_if_complete(self) -> None:
        if not self._waiting or len(self._waiting) < self._n_fits:
            return
        pending, self._waiting = self._waiting, {}
        try:
            totals = _totals(list(pending.values()))
        except BaseException as error:
            for future in pending:
                future.set_exception(error)
        else:
            for future, total in zip(pending, totals):
                future.set_result(total)


_active_barrier: ContextVar[_PassBarrier | None] = ContextVar("convoy", default=None)


@contextmanager
def shared_passes() -> Iterator[None]:
    """Share Spark jobs between concurrent fits in this context. A job failure propagates to all."""
    token = _active_barrier.set(_active_barrier.get() or _PassBarrier())
    try:
        yield
    finally:
        _active_barrier.reset(token)


@contextmanager
def passes() -> Iterator[Callable[[RDD, PartitionAggregator], np.ndarray]]:
    """Yield a function that sums over partitions for one fit. Other fits wait for its next call."""
    barrier = _active_barrier.get() or _PassBarrier()
    barrier.join()
    try:
        yield barrier.total
    finally:
        barrier.leave()


def aggregation_depth(n_tasks: int) -> int:
    """Return the ``treeReduce`` depth needed to merge the results of ``n_tasks`` tasks."""
    return max(math.ceil(math.log(n_tasks, _FAN_IN)), 1)


def _totals(requests: Sequence[tuple[RDD, PartitionAggregator]]) -> list[np.ndarray]:
    """Compute the sums for all requests in a single Spark job."""
    rdds, aggregators = zip(*requests)
    request_ids = [
        i for i, rdd in enumerate(rdds) for _ in range(rdd.getNumPartitions())
    ]

    def aggregate_partition(index: int, partition: Iterator) -> Iterator[dict]:
        yield {request_ids[index]: aggregators[request_ids[index]](partition)}

    def merge_sums(left: dict, right: dict) -> dict:
        return {
            **left,
            **right,
            **{key: left[key] + right[key] for key in left if key in right},
        }

    union_rdd = rdds[0].context.union(list(rdds)) if len(rdds) > 1 else rdds[0]
    depth = aggregation_depth(len(request_ids))
    sums = union_rdd.mapPartitionsWithIndex(aggregate_partition).treeReduce(
        merge_sums, depth
    )
    return [sums[i] for i in range(len(rdds))]
