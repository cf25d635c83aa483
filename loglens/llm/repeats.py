"""Removal of long passages that stand more than once in a corpus.

Every run of `window` words that also starts elsewhere is removed, wherever it
stands. Windows are counted exactly by super-k-mer partitioning:

* A window's minimiser is its smallest hash of a few consecutive words. Equal
  windows have equal minimisers, and neighbouring windows mostly share theirs.
* Consecutive windows with one minimiser travel as one packed string to the
  minimiser's shard: about three times the text in all, not `window` times.
  A task sends a string twice at most. Its other places are known to repeat then,
  so a passage in very many texts doesn't pile up in one shard.
* The words around a very common passage differ from text to text and share its
  minimiser. Windows of such a minimiser travel as digests instead, each to the
  shard of its digest. A sample finds these minimisers; it only balances the shards.
* A shard sorts the hashes of its windows and compares the words of equal ones.

The repeated word ranges then join their texts by digest. Equal texts share
their ranges, so repeated rows and ids need no numbering.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import spare_name
from loglens.llm.words import SOLID, RunningHash, byte_buffers, find_words, slices, sliding_min, with_text_columns

WINDOW = 35
MINIMISER_WORDS = 4
#: Packed strings that a task gathers before it hands them on.
FLUSH_BYTES = 32 << 20
#: Packed strings that a shard holds, about.
SHARD_BYTES = 16 << 20
#: Packed strings take about so many times the bytes of their texts.
PACKED_SIZE = 3
#: One text in so many is searched for crowded minimisers, and all texts of a corpus of up to SHARD_BYTES.
SAMPLED = 256
STRINGS, DIGESTS, KNOWN = 0, 1, 2
OWNER = np.dtype([("text", "S16"), ("word", "<i4")])
RANGE = np.dtype([("text", "S16"), ("first", "<i4"), ("stop", "<i4")])


def super_kmers(texts: pa.Array, window: int = WINDOW) -> Iterator[tuple[int, int, np.uint64, bytes]]:
    """(text, first word, minimiser, words) for each run of windows that share a minimiser."""
    words = find_words(texts, SOLID).spaced()
    if len(words.start) < window:
        return
    size = min(MINIMISER_WORDS, window)
    at = np.arange(len(words.start) - size + 1)
    least = sliding_min(RunningHash(words.hashes()).of(at, at + size), window - size + 1)
    text = words.text_of_word()
    inside = text[: len(least)] == text[window - 1 :]
    starts_run = inside.copy()
    starts_run[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])
    ends_run = inside.copy()
    ends_run[:-1] &= ~inside[1:] | starts_run[1:]
    first, last = np.flatnonzero(starts_run), np.flatnonzero(ends_run)
    data = words.data.tobytes()
    packed = (data[a:b] for a, b in zip(words.start[first].tolist(), words.end[last + window - 1].tolist()))
    yield from zip(text[first].tolist(), (first - words.first[text[first]]).tolist(), least[first], packed)


def repeated_windows(strings: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(string, first word) of every window that stands at least twice in the strings."""
    blocks = [_windows(strings, lo, hi, window) for lo, hi in _blocks(strings)]
    string, word, begin, end, hashes = (np.concatenate(x) for x in zip(*blocks))
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(order), bool)
    left, right = order[:-1][equal], order[1:][equal]
    clash = []
    for i in range(0, len(left), 1 << 16):
        a, b = left[i : i + (1 << 16)], right[i : i + (1 << 16)]
        spans = (x.tolist() for x in (string[a], begin[a], end[a], string[b], begin[b], end[b]))
        same = np.array([strings[s][i:j] == strings[t][k:m] for s, i, j, t, k, m in zip(*spans)], bool)
        repeated[a[same]] = repeated[b[same]] = True
        clash += hashes[a[~same]].tolist()
    for value in set(clash):  # different windows with one hash
        same = np.flatnonzero(hashes == value)
        found = [strings[string[x]][begin[x] : end[x]] for x in same]
        counts = Counter(found)
        repeated[same] = [counts[x] > 1 for x in found]
    return string[repeated], word[repeated]


def _blocks(strings: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    lo = size = 0
    for i, s in enumerate(strings):
        size += len(s)
        if size >= most or i == len(strings) - 1:
            yield lo, i + 1
            lo, size = i + 1, 0


def _windows(strings: list[bytes], lo: int, hi: int, window: int) -> tuple[np.ndarray, ...]:
    """Of the windows of strings[lo:hi]: string, first word, byte range in it and hash."""
    texts = pa.array(strings[lo:hi], pa.large_binary())
    words = find_words(texts, SOLID)
    at = np.arange(max(0, len(words.start) - window + 1))
    owner = words.text_of_word()
    at = at[owner[at] == owner[at + window - 1]]
    own = owner[at]
    offset = np.concatenate([[0], np.cumsum([len(s) for s in strings[lo:hi]])])[own]
    hashes = RunningHash(words.hashes()).of(at, at + window)
    return own + lo, (at - words.first[own]).astype(np.int32), (words.start[at] - offset).astype(np.int32), (words.end[at + window - 1] - offset).astype(np.int32), hashes


def joined_ranges(owners: np.ndarray, string: np.ndarray, word: np.ndarray, window: int) -> np.ndarray:
    """Word ranges of the texts that repeated windows cover; windows that start at consecutive words make one."""
    order = np.lexsort((word, string))
    string, word = string[order], word[order]
    fresh = np.ones(len(word), bool)
    fresh[1:] = (string[1:] != string[:-1]) | (word[1:] != word[:-1] + 1)
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(word))[: len(begin)] - 1
    ranges = np.empty(len(begin), RANGE)
    owner = owners[string[begin]]
    ranges["text"], ranges["first"], ranges["stop"] = owner["text"], owner["word"] + word[begin], owner["word"] + word[end] + window
    return ranges


def window_digests(packed: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Each window of a packed string: its first word there, and its digest."""
    starts = [0, *(i + 1 for i, byte in enumerate(packed) if byte == 32)]
    ends = [*(x - 1 for x in starts[1:]), len(packed)]
    for i in range(len(starts) - window + 1):
        yield i, hashlib.md5(packed[starts[i] : ends[i + window - 1]]).digest()


def crowded_minimisers(docs: DataFrame, text_bytes: int, text: str = "text", window: int = WINDOW) -> set[int]:
    """Minimisers whose strings would fill a quarter of a shard or more, by a sample of docs."""
    rate = max(1 / SAMPLED, min(1.0, SHARD_BYTES / max(1, text_bytes)))
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(rate * (1 << 20))).select(text)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sizes: Counter[int] = Counter()
            for _, _, least, packed in super_kmers(batch.column(0), window):
                sizes[int(least.view(np.int64))] += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (sizes.keys(), sizes.values())], names=["minimiser", "size"])

    sizes = sample.mapInArrow(weigh, "minimiser long, size long").groupBy("minimiser").agg(F.sum("size").alias("size"))
    return {r.minimiser for r in sizes.where(F.col("size") >= rate * SHARD_BYTES / 4).select("minimiser").collect()}


def repeated_ranges(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Word ranges to remove: text_md5 (16 bytes), first, stop. Ranges of a text may overlap."""
    text_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(8, -(-PACKED_SIZE * text_bytes // SHARD_BYTES))
    crowded = crowded_minimisers(docs, text_bytes, text, window)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = defaultdict(lambda: ([], [])), 0  # (shard, kind) -> strings or digests, and their owners
        copies: Counter[bytes] = Counter()
        sent: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            squeeze = zstandard.ZstdCompressor(level=1).compress
            rows = [
                (shard, kind, squeeze((b"\n" if kind == STRINGS else b"").join(packed)), squeeze(np.array(owners, RANGE if kind == KNOWN else OWNER).tobytes()))
                for (shard, kind), (packed, owners) in gathered.items()
            ]
            gathered.clear()
            sent.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names=["shard", "kind", "packed", "owners"])

        def send(kind: int, minimiser: int, packed: bytes, text_md5: bytes, word: int, n_words: int) -> int:
            sent[packed] += 1
            if sent[packed] > 2:  # it surely repeats
                gathered[text_md5[0] % shards, KNOWN][1].append((text_md5, word, word + n_words))
                return 0
            strings, owners = gathered[minimiser % shards, kind]
            strings.append(packed)
            owners.append((text_md5, word))
            return len(packed)

        for batch in slices(batches, text):
            data, offsets = byte_buffers(batch.column(0))
            data = data.tobytes()
            keys = [hashlib.md5(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            rows = []
            for i, k in enumerate(keys):  # two copies of a text show all that more would
                copies[k] += 1
                if copies[k] <= 2:
                    rows.append(i)
            for row, word, least, packed in super_kmers(batch.column(0).take(pa.array(rows, pa.int64())), window):
                key = keys[rows[row]]
                if int(least.view(np.int64)) in crowded:
                    for i, digest in window_digests(packed, window):
                        size += send(DIGESTS, int.from_bytes(digest[:8]), digest, key, word + i, window)
                else:
                    size += send(STRINGS, int(least), packed, key, word, packed.count(b" ") + 1)
            if size > FLUSH_BYTES:
                yield flush()
                size = 0
        if gathered:
            yield flush()

    def find(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        kinds = shard.column("kind").to_numpy()
        parts = lambda name, kind: [expand(shard.column(name)[i].as_py()) for i in np.flatnonzero(kinds == kind).tolist()]
        ranges = [np.frombuffer(b"".join(parts("owners", KNOWN)), RANGE)]
        if strings := [s for p in parts("packed", STRINGS) for s in p.split(b"\n")]:
            owners = np.frombuffer(b"".join(parts("owners", STRINGS)), OWNER)
            ranges.append(joined_ranges(owners, *repeated_windows(strings, window), window))
        if digests := b"".join(parts("packed", DIGESTS)):
            owners = np.frombuffer(b"".join(parts("owners", DIGESTS)), OWNER)
            _, which, counts = np.unique(np.frombuffer(digests, "S16"), return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[which] > 1)
            ranges.append(joined_ranges(owners, again, np.zeros(len(again), np.int32), window))
        found = np.concatenate(ranges)
        keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(found), [None, pa.py_buffer(found["text"].tobytes())])
        return pa.table({"text_md5": keys.cast(pa.binary()), "first": pa.array(found["first"]), "stop": pa.array(found["stop"])})

    packed = docs.select(text).mapInArrow(pack, "shard long, kind int, packed binary, owners binary")
    session_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if shards > 8 * session_tasks:  # so that a task has about as many shards whatever the input
        packed = packed.repartition(-(-shards // 8), "shard")
    return packed.groupBy("shard").applyInArrow(find, "text_md5 binary, first int, stop int")


def without_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """docs with every repeated passage cut out of `text`, and how many words went.

    A word goes if it lies in any run of `window` words that starts anywhere
    else in docs, in the same text included. What stays keeps its white space.
    Adds n_words (before the cut) and n_removed (columns of these names are
    replaced). A null text stays null and has no words. Rows with equal texts
    of `window` words or more lose them all. An empty table gives no rows.
    """
    md5, ranges_name = spare_name(docs, "text_md5"), spare_name(docs, "repeated_ranges")
    found = repeated_ranges(docs, text, window).distinct().groupBy(F.col("text_md5").alias(md5)).agg(F.collect_list(F.struct("first", "stop")).alias(ranges_name))
    no_text = F.monotonically_increasing_id().cast("string").cast("binary")  # matches nothing, and spreads null texts over tasks
    joined = docs.withColumn(md5, F.coalesce(F.unhex(F.md5(text)), no_text)).join(found, md5, "left").drop(md5)

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = find_words(batch.column(text), SOLID)
        data, offsets = byte_buffers(batch.column(text))
        kept, removed = [], []
        for row, ranges in enumerate(batch.column(ranges_name)):
            low, n = words.first[row], words.counts[row]
            here = data[offsets[row] : offsets[row + 1]]
            if not ranges.is_valid:
                kept.append(here.tobytes() if batch.column(text)[row].is_valid else None)
                removed.append(0)
                continue
            gone = np.zeros(n + 1, np.int64)
            bounds = ranges.values
            np.add.at(gone, bounds.field("first").to_numpy(), 1)
            np.add.at(gone, bounds.field("stop").to_numpy(), -1)
            gone = np.cumsum(gone)[:n] > 0
            edges = np.append(words.start[low : low + n] - offsets[row], len(here))
            stay = np.repeat(np.append(True, ~gone), np.diff(np.append(0, edges)))
            kept.append(here[stay].tobytes())
            removed.append(int(gone.sum()))
        return {text: pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}

    return with_text_columns(joined, f"`{text}` string, n_words long, n_removed long", cut, text).drop(ranges_name)
