"""Sharding of a corpus into contiguous ranges of near-equal bytes.

Rows with equal texts form one group, which is never split. Groups are ordered by a hash of
their text. The smallest shard capacity that lets the ordered groups fit into the wanted number
of shards is found by binary search, each candidate being checked greedily.

The search needs exact group sizes only around the cuts. It starts from the sizes of hash ranges
and asks Spark for finer ranges where a cut could fall, until no finer range can lower the
capacity. So the driver holds a few thousand sizes, however large the corpus is.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.llm.common import stored, text_hash

#: Leading hash bits of the first ranges, and how many more each finer look takes.
FIRST_BITS, MORE_BITS = 11, 6
#: Rows of a shard are numbered in so many parts side by side.
NUMBERED_PARTS = 512


@dataclass(frozen=True)
class Span:
    """Groups of a hash range: their smallest and largest hash and their summed size."""

    first: int
    last: int
    size: int

    @property
    def single(self) -> bool:
        return self.first == self.last


def shard_rows(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its shard and its place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1; a null text has none), ``text_crc32``
    (0 for a null text), ``shard`` from 0 and ``slot``, which counts each shard's rows from 0
    without gaps. Repeated rows stay repeated; a text larger than the average shard gets a shard
    of its own size; with fewer groups than shards, the last shards stay empty.
    """
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
            text_hash(F.col("text")).alias("group"),
        ),
        "shard-sizes",
    )
    cuts = shard_cuts(rows, shards)
    shard = sum((F.when(F.col("group") >= F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    part = F.pmod(F.xxhash64("doc_id", "group"), F.lit(NUMBERED_PARTS)).cast("int")
    rows = rows.withColumns({"shard": shard.cast("int"), "part": part})
    # One row per shard and part: a table whose size is set by the two constants.
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "group")
    numbered = rows.withColumn("number", F.row_number().over(order))
    return numbered.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")
    )


def shard_cuts(rows: DataFrame, shards: int) -> list[int]:
    """First ``group`` hash of every shard after the first; ``rows`` has ``group`` and ``size``."""
    bits = FIRST_BITS
    spans = {bits: _spans(rows, bits)}
    while True:
        ordered = sorted((s for level in spans.values() for s in level.values()), key=lambda s: s.first)
        least = smallest_capacity(ordered, shards, divisible=True)
        most = smallest_capacity(ordered, shards, divisible=False)
        if least >= most:
            return balanced_cuts(ordered, shards, most)
        unsure = _around_cuts(ordered, least, most)
        finer = {}
        for level in list(spans):
            chosen = [prefix for prefix, s in spans[level].items() if s in unsure]
            if chosen:
                inside = rows.where(F.shiftright("group", 64 - level).isin(chosen))
                new_level = min(64, level + MORE_BITS)
                finer.setdefault(new_level, {}).update(_spans(inside, new_level))
                for prefix in chosen:
                    del spans[level][prefix]
        for level, found in finer.items():
            spans.setdefault(level, {}).update(found)


def _spans(rows: DataFrame, bits: int) -> dict[int, Span]:
    prefix = F.shiftright("group", 64 - bits).alias("prefix")
    found = rows.groupBy(prefix).agg(F.min("group"), F.max("group"), F.sum("size")).collect()
    return {prefix: Span(first, last, size) for prefix, first, last, size in found}


def smallest_capacity(spans: list[Span], shards: int, divisible: bool) -> int:
    """Binary search for the least capacity with which ``spans`` fill at most ``shards`` shards.

    With ``divisible``, spans of several groups may be cut anywhere, which gives a lower bound.
    """
    total = sum(s.size for s in spans)
    low, high = -(-total // shards), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        if len(_greedy_ends(spans, middle, divisible, shards)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _greedy_ends(spans: list[Span], capacity: int, divisible: bool, shards: int) -> list[int]:
    """Where each shard ends, in bytes from the start, when every shard is filled up in turn.

    Gives up, with one end too many, once ``shards`` are not enough.
    """
    start, position, ends = 0, 0, []
    for span in spans:
        after = position + span.size
        while after - start > capacity:
            cut = start + capacity if divisible and not span.single else position
            if cut == start or len(ends) >= shards:
                return [*ends, *[position] * (shards + 1)][: shards + 1]
            ends.append(cut)
            start = cut
        position = after
    return [*ends, position]


def _around_cuts(spans: list[Span], least: int, most: int) -> set[Span]:
    """Spans of several groups that a cut may touch with a capacity from ``least`` to ``most``."""
    shards = len(spans) + 1
    early, late = (_greedy_ends(spans, c, True, shards) for c in (least, most))
    late += [late[-1]] * (len(early) - len(late))
    ends = list(accumulate(s.size for s in spans))
    found = set()
    for a, b in zip(early[:-1], late):
        found.update(s for s in spans[bisect_left(ends, a) : bisect_left(ends, b) + 1] if not s.single)
    return found


def balanced_cuts(spans: list[Span], shards: int, capacity: int) -> list[int]:
    """Cuts between spans that keep to ``capacity`` and leave the shards as even as they can be."""
    edges = [0, *accumulate(s.size for s in spans)]
    total, latest = edges[-1], []
    edge = total
    for _ in range(shards):  # from the end: where the last 1, 2, ... shards may begin at the earliest
        edge = edges[bisect_left(edges, edge - capacity)]
        latest.append(edge)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        low = bisect_left(edges, max(start, latest[left - 1]))
        high = bisect_right(edges, start + capacity) - 1
        ideal = start + (total - start) / (left + 1)
        near = bisect_left(edges, ideal, low, high)
        if near > low and ideal - edges[near - 1] < edges[near] - ideal:
            near -= 1
        start = edges[near]
        if near < len(spans):
            cuts.append(spans[near].first)
    return cuts
