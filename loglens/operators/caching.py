"""What a cache in front of all servers would have answered in their place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT_SECONDS = 3600


def fetched(path: np.ndarray, second: np.ndarray, kept_seconds: int, fresh_until: int | None = None) -> np.ndarray:
    """Which rows a cache has to fetch. Rows are sorted by path number, then second, and distinct.

    fresh_until tells until when the first path's answer is still kept.
    """
    n = len(path)
    out = np.zeros(n, bool)
    if not n:
        return out
    # The first row at which an answer fetched now has run out, or the next path's first row.
    base = second.min()
    span = int(second.max() - base) + kept_seconds + 1
    key = path * span + (second - base)
    following = np.searchsorted(key, key + kept_seconds)
    # After a long enough pause a row is always a fetch, so these chains run side by side.
    sure = np.ones(n, bool)
    sure[1:] = (path[1:] != path[:-1]) | (second[1:] - second[:-1] >= kept_seconds)
    starts = np.flatnonzero(sure)
    if fresh_until is not None:
        starts = np.concatenate([[np.searchsorted(np.where(path == path[0], second, np.iinfo(np.int64).max), fresh_until)], starts[1:]])
    at = starts[starts < n]
    while len(at):
        out[at] = True
        at = following[at]
        at = at[at < n]
        at = at[~out[at]]
    return out


def shared_cache_trial(df: DataFrame, kept_seconds: int = KEPT_SECONDS) -> DataFrame:
    """Per path: requests, hits of a shared cache, and the bytes that these would have spared.

    Only answered GET requests (status 200) with a path and a time count. The first one for a path
    is fetched and kept for kept_seconds; those in that time are hits, and the next one
    after it is fetched again. Of requests in the same second the first in the log comes
    first. Needs log_file, line_no, method, path, status, size and event_time.

    Requests of a path are first summed up by second, so a busy path leaves at most one
    row a second. A task then walks its paths in order, a batch at a time.
    """
    asked = df.filter((F.col("method") == "GET") & (F.col("status") == 200) & F.col("event_time").isNotNull() & F.col("path").isNotNull())
    size = F.coalesce("size", F.lit(0))
    seconds = asked.groupBy("path", F.unix_seconds("event_time").alias("second")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(size).alias("bytes"),
        F.min(F.struct("log_file", "line_no", "size")).alias("first"),
    )
    seconds = seconds.select("path", "second", "requests", "bytes", F.coalesce("first.size", F.lit(0)).alias("first_bytes"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, fresh_until = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = batch.column("path").dictionary_encode()
            path, second = paths.indices.to_numpy(), batch.column("second").to_numpy()
            names = paths.dictionary
            goes_on = names[0].as_py() == last
            fetch = fetched(path.astype(np.int64), second, kept_seconds, fresh_until if goes_on else None)
            requests, size, first = (batch.column(c).to_numpy() for c in ("requests", "bytes", "first_bytes"))
            sums = [np.zeros(len(names), np.int64) for _ in range(3)]
            for total, value in zip(sums, (requests, requests - fetch, size - fetch * first)):
                np.add.at(total, path, value)
            yield pa.RecordBatch.from_arrays([names, *map(pa.array, sums)], names=["path", "requests", "hits", "spared_bytes"])
            own = np.flatnonzero(fetch & (path == path[-1]))
            if len(own):
                fresh_until = int(second[own[-1]]) + kept_seconds
            last = names[len(names) - 1].as_py()

    ordered = seconds.repartition("path").sortWithinPartitions("path", "second")
    parts = ordered.mapInArrow(walk, "path string, requests long, hits long, spared_bytes long")
    return parts.groupBy("path").agg(*[F.sum(c).alias(c) for c in ("requests", "hits", "spared_bytes")])
