"""Removal of long strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in another
document or the same one. Sorting every suffix of a corpus would move each byte many times, so
suffixes are brought together by content first:

1. Every window of ``length`` bytes picks one short piece of itself, the one with the least hash.
   Equal windows pick equal pieces. Neighbouring windows mostly share a piece and form a run.
2. Runs whose piece occurs once hold no repeated window. Runs whose whole text occurs more than
   once are repeated from end to end. Both are told by counting hashes.
3. What is left are runs at the edges of repeated passages. Their windows are suffix-sorted in
   small groups: prefix polynomial hashes and a binary search give the common extension of two
   suffixes, a merge sort orders them, and equal neighbours are verified byte by byte.
4. The runs around a very common passage are dealt to several such groups. One window of each
   kind then stands for its group: those with a hash that other groups have too are sorted again.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import returning_memory, stored, text_hash, with_fields

#: Bytes of the piece that a window picks.
PIECE = 48
#: Runs left to be sorted are grouped by all but so many bytes of their windows.
SLACK = 38
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
#: A window's candidates are compared by hash, then by place: the low bits hold the place.
PLACE = np.uint64((1 << 24) - 1)
#: Longer texts are worked on in parts of so many bytes, and groups are sorted in batches as large.
PART_BYTES = 1_000_000
#: Of the runs around one piece, about so many are sorted together.
GROUP_RUNS = 2_000


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(size, b, np.uint64)])) for b in (BASE, UNBASE))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class PrefixHashes:
    """Polynomial hashes of any strings inside ``data``, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, (len(data) + 1).bit_length())
        self.powers, self.inverses = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverses[starts]

    def mixed(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hashes whose every bit depends on the whole string, to choose and to group by."""
        h = self.of(starts, lengths)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a piece: first start, count, hash of the piece, hash of the run."""
    found = []
    for part in range(0, max(0, len(data) - length + 1), PART_BYTES):
        text = data[part : part + PART_BYTES + length - 1]
        hashes = PrefixHashes(text)
        places = np.arange(len(text) - PIECE + 1)
        pieces = hashes.mixed(places, PIECE)
        least = (pieces & ~PLACE) | places.astype(np.uint64)
        span, wanted = 1, length - PIECE + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        chosen = (least & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        counts = np.diff(np.append(starts, len(chosen)))
        found.append((part + starts, counts, pieces[chosen[starts]], part + chosen[starts],
                      hashes.mixed(starts, counts - 1 + length)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 5


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``length``: a binary search."""
    shared = np.zeros(len(a), np.int64)
    step = 1 << (length.bit_length() - 1)
    while step:
        longer = np.minimum(shared + step, length)
        shared = np.where(hashes.of(a, longer) == hashes.of(b, longer), longer, shared)
        step >>= 1
    return shared


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray,
                  length: int) -> np.ndarray:
    """Merge-sorts the suffixes at ``starts`` inside each group, by their first ``length`` bytes.

    ``groups`` is ascending. All merges of one level run side by side: every suffix finds its
    place in the neighbouring run by binary search. Returns the sorted starts.
    """
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    sizes = np.diff(np.append(first, len(groups)))
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    starts, run = starts.copy(), 1
    active = np.flatnonzero(end - begin > run)
    while len(active):
        offset = active - begin[active]
        own = begin[active] + offset // run * run
        is_left = offset // run % 2 == 0
        low = np.minimum(np.where(is_left, own + run, own - run), end[active])
        high = np.minimum(low + run, end[active])
        other, mine = low.copy(), starts[active]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = mine[open_], starts[middle]
            shared = common_extension(hashes, a, b, length)
            equal = shared >= length
            at = np.minimum(shared, length - 1)
            # Equal suffixes keep their order: those of the left run come first.
            after = np.where(equal, ~is_left[open_], data[a + at] > data[b + at])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        base = np.where(is_left, own, own - run)
        merged = starts.copy()
        merged[base + (active - own) + (low - other)] = mine
        starts, run = merged, run * 2
        active = np.flatnonzero(end - begin > run)
    return starts


def repeated_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the windows at ``starts`` equal another of their group, byte for byte, and one of each kind."""
    order = np.argsort(groups, kind="stable")
    groups, hashes = groups[order], PrefixHashes(data)
    ordered = sort_suffixes(data, hashes, starts[order], groups, length)
    same = np.flatnonzero((groups[1:] == groups[:-1]) & (
        common_extension(hashes, ordered[1:], ordered[:-1], length) >= length))
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    verified = [part[(windows[ordered[part]] == windows[ordered[part + 1]]).all(axis=1)]
                for part in np.array_split(same, len(same) // 10_000 + 1)]
    places = np.concatenate(verified)
    return np.isin(starts, np.concatenate([ordered[places], ordered[places + 1]])), ~np.isin(starts, ordered[places + 1])


RUN = "row long, start int, count int, piece long, place int, run long"


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                if len(data := text.as_buffer()) >= length:
                    start, count, piece, place, run = window_runs(np.frombuffer(data, np.uint8), length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), row)), pa.array(start.astype(np.int32)),
                         pa.array(count.astype(np.int32)), pa.array(piece.view(np.int64)),
                         pa.array((place - start).astype(np.int32)), pa.array(run.view(np.int64))],
                        ["row", "start", "count", "piece", "place", "run"])

    return docs.select("row", "text").mapInArrow(returning_memory(_gathered(find, RUN)), RUN)


def _gathered(function, schema: str, rows: int = 50_000):
    """``function`` with its many small batches joined to larger ones."""
    def gather(batches):
        held, size = [], 0
        for batch in function(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
    return gather


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Repeated windows of ``docs`` (``row``, ``text``): ``row``, ``start`` and ``size`` in bytes."""
    runs = _runs(docs, length)
    pieces = runs.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    # Stored first, the counts leave Spark free to split the runs of a very common piece over tasks.
    pieces = stored(pieces, "common-pieces")
    runs = stored(runs.join(pieces, "piece", "left_semi"), "shared-pieces")
    texts = runs.groupBy("piece", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "count", "place")).alias("one"))
    texts = stored(texts, "run-texts")
    whole = runs.join(texts.where("copies > 1").select("piece", "run"), ["piece", "run"], "left_semi")
    several = texts.groupBy("piece").agg(F.ceil(F.count("*") / GROUP_RUNS).cast("int").alias("parts"), F.count("*").alias("n"))
    unsure = texts.join(several.where("n > 1"), "piece").select("one.*", "copies", "parts")
    size = (F.col("count") + length - 1).alias("size")
    return whole.select("row", "start", size).unionByName(_edge_spans(docs, unsure, length))


SPANS = "row long, start int, size int, window long, known boolean"
CUTS = "group long, row long, start int, count int, place int, copies long, parts int, bytes binary"


def _edge_spans(docs: DataFrame, unsure: DataFrame, length: int) -> DataFrame:
    """Repeated windows of runs that occur once but share their piece with other runs."""
    found = stored(_sorted_groups(_cuts(docs, unsure, length), length), "edge-spans")
    # Windows that stand for a part of a large group have a hash. What only one part has is not repeated.
    standing = found.where("window is not null")
    shared = stored(standing.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "shared-windows")
    standing = standing.join(shared, "window", "left_semi")
    single = standing.select("row", "start", F.lit(1).alias("count"), F.lit(0).alias("place"),
                             F.when(F.col("known"), 2).otherwise(1).cast("long").alias("copies"), F.lit(1).alias("parts"))
    across = _sorted_groups(_cuts(docs, single, length), length)
    return found.where("window is null").unionByName(across).select("row", "start", "size")


def _cuts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of ``runs``, each cut where the piece's place in the window passes a multiple of the slack."""
    fields = F.struct("start", "count", "place", "copies", "parts")
    wanted = runs.groupBy("row").agg(F.collect_list(fields).alias("runs"))
    texts = docs.select("row", "text").join(wanted.hint("shuffle_hash"), "row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, runs in zip(batch["row"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
                data, found = text.as_buffer().to_pybytes(), []
                for r in runs:
                    first, last = r["place"], r["place"] - r["count"] + 1  # of the piece, in its windows
                    while first >= last:
                        low = max(last, first // SLACK * SLACK)
                        start, count = r["start"] + r["place"] - first, first - low + 1
                        found.append((start, count, first, r["copies"], r["parts"], data[start : start + count - 1 + length]))
                        first = low - 1
                if found:
                    yield _pieces(row, found, length)

    return texts.mapInArrow(returning_memory(_gathered(cut, CUTS)), CUTS)


def _sorted_groups(cuts: DataFrame, length: int) -> DataFrame:
    """Spans of the windows that another cut of their group repeats.

    A group of several parts also returns one window of each kind, with its hash and whether it is
    ``known`` to be repeated.
    """
    groups = cuts.repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch["bytes"].nbytes
            if size >= PART_BYTES:
                rows = pa.Table.from_batches(held)
                group = rows["group"].to_numpy()
                complete = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if complete:
                    yield from _compared(rows.slice(0, complete), length)
                    held = rows.slice(complete).to_batches()
                    size = sum(b["bytes"].nbytes for b in held)
        if held:
            yield from _compared(pa.Table.from_batches(held), length)

    return groups.mapInArrow(returning_memory(compare), SPANS)


def _pieces(row: int, found: list[tuple], length: int) -> pa.RecordBatch:
    """Cut runs with the hash of the bytes that all windows of such a cut have in common.

    Runs dealt to parts also differ in the part, which follows from their row and start.
    """
    start, count, place, copies, parts, texts = zip(*found)
    sizes, dealt = np.array([len(t) for t in texts]), np.array(parts)
    hashes = PrefixHashes(np.frombuffer(b"".join(texts), np.uint8))
    step = np.array(place) // SLACK
    common = np.cumsum(sizes) - sizes + np.array(place) - step * SLACK
    group = hashes.mixed(common, length - SLACK + 1).view(np.int64) + step
    part = (np.int64(row) ^ np.array(start) * np.int64(0x9E3779B1)) % dealt
    return pa.RecordBatch.from_arrays(
        [pa.array(group + part * np.int64(0x2545F4914F6CDD1D)), pa.array(np.full(len(found), row)), pa.array(start, pa.int32()),
         pa.array(count, pa.int32()), pa.array(place, pa.int32()), pa.array(copies, pa.int64()), pa.array(parts, pa.int32()),
         pa.array(texts, pa.binary())],
        ["group", "row", "start", "count", "place", "copies", "parts", "bytes"])


def _compared(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """What ``_sorted_groups`` returns, for complete groups."""
    _, number, members = np.unique(rows["group"].to_numpy(), return_inverse=True, return_counts=True)
    useful = (members[number] > 1) | (rows["parts"].to_numpy() > 1)
    rows, number = rows.filter(pa.array(useful)), number[useful]
    if not rows.num_rows:
        return
    texts = rows["bytes"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes, count = np.array([len(t) for t in texts]), rows["count"].to_numpy()
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = (np.cumsum(sizes) - sizes)[owner] + nth
    row, start = rows["row"].to_numpy()[owner], rows["start"].to_numpy()[owner] + nth
    # Equal windows hold their piece in the same place.
    place = rows["place"].to_numpy()[owner] - nth
    repeated, one_of_each = repeated_windows(data, starts, number[owner] * length + place, length)
    known = repeated | (rows["copies"].to_numpy()[owner] > 1)
    standing = one_of_each & (rows["parts"].to_numpy()[owner] > 1)
    if standing.any():
        windows = PrefixHashes(data).mixed(starts[standing], length).view(np.int64)
        yield _found(row[standing], start[standing], np.full(len(windows), length), windows, known[standing])
    repeated &= rows["copies"].to_numpy()[owner] == 1  # the others are known to be repeated
    begins = np.flatnonzero(repeated & ~np.concatenate([[False], repeated[:-1] & (owner[1:] == owner[:-1])]))
    ends = np.flatnonzero(repeated & ~np.concatenate([repeated[1:] & (owner[1:] == owner[:-1]), [False]]))
    yield _found(row[begins], start[begins], ends - begins + length)


def _found(row: np.ndarray, start: np.ndarray, size: np.ndarray, window=None, known=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
         pa.nulls(len(row), pa.int64()) if window is None else pa.array(window),
         pa.nulls(len(row), pa.bool_()) if known is None else pa.array(known)], ["row", "start", "size", "window", "known"])


def remove_repeats(docs: DataFrame, length: int = 200, carried: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without bytes that a string repeated elsewhere covers.

    Returns ``doc_id``, ``text``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, joined; a cut
    may fall inside a character), ``n_removed`` and ``n_spans``. All copies of a string go, the
    first too, judged on the texts as they came. Texts under ``length`` bytes stay whole; null
    texts stay null and count as empty; a repeated row repeats all of its text; of the other
    columns those in ``carried`` are kept.
    """
    docs = docs.select("doc_id", "text", *carried)
    docs = docs.withColumn("row", F.xxhash64("doc_id", text_hash(F.col("text"))))
    texts = docs.select("row", "text").where("text is not null")
    spans = repeated_spans(texts, length).groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "text", *carried, "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, joined = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged = _merged(spans.as_py() or ())
                edges = [0, *(e for span in merged for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(data) - len(kept[-1]))
                joined.append(len(merged))
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.int64()), pa.array(joined, pa.int64())],
                [*batch.schema.names[:-1], "n_bytes", "kept", "n_removed", "n_spans"])

    return joined.mapInArrow(
        returning_memory(remove), with_fields(joined.drop("spans"), "n_bytes long, kept binary, n_removed long, n_spans long"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted((s["start"], s["start"] + s["size"]) for s in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged
