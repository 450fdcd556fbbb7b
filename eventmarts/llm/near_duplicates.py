"""Near-duplicate documents by shingles of several words.

1. Each text gets a signature from its weighted shingles. A shingle arrives at random times, more
   often the heavier it is, and each arrival falls on one register; a register keeps the shingle
   that came first. Two texts agree in a register as often as their shingles are alike. Once every
   register is filled, later arrivals cannot matter, so few shingles are drawn more than once.
2. Texts are sorted by their signature, once for every band of registers, from that band on.
   Neighbours that agree in the whole band are candidates. However many texts share a band, each
   is paired with one neighbour only, the one that agrees with it furthest.
3. Candidates are verified with their exact sets of shingles, and verified links are joined to
   groups. The first links to be verified are one for every text. The others are needed only where
   they could join two groups.
4. Among many texts of one template, less similar ones can stand between two that are alike. Texts
   of bands that still hold several groups are therefore joined on their rarest shingles: two sets
   that are alike share one of these, whatever else lies between them.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import returning_memory, stored, text_hash
from eventmarts.llm.components import connected_components
from eventmarts.llm.decontamination import words_of

#: Bands of registers, registers in a band, and how many registers the order looks at.
#: Texts with a likeness of 0.8 agree in at least one of the bands in all but 1 of 30,000 cases.
BANDS, BAND, DEPTH = 20, 4, 12
REGISTERS = BANDS * BAND
REMEMBERED_WORDS = 200_000
#: Shingles are counted in a table of 2 to the power of so many places, by their first bits.
COUNTED_BITS = 20
#: A repeated shingle weighs more by this part of its count's logarithm. It is small, since texts are
#: verified by their sets of shingles: repeats must not keep alike texts from sharing a band.
REPEATS = 0.125
#: 64-bit columns of the sketch that tells how many shingles two texts differ in at least.
SKETCH = 8
MIX = np.uint64(0xD6E8FEB86659FD93)


class ShingleHasher:
    """64-bit hashes of runs of ``words`` words; a shorter text is one shingle."""

    def __init__(self, words: int):
        self.words = words
        self.codes: dict[bytes, int] = {}
        self.factors = np.random.default_rng(7).integers(1, 2**63, words, np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        words, codes = words_of(text), self.codes
        if not words:
            return np.zeros(0, np.uint64)
        if len(codes) > REMEMBERED_WORDS:
            codes.clear()
        for word in set(words).difference(codes):
            codes[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        values = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(values))
        count = len(values) - size + 1
        return _mixed(sum(values[k : k + count] * self.factors[k] for k in range(size)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Registers of a text, 16 bits each, from the hashes of its shingles, repeats included."""
    elements, counts = np.unique(shingles, return_counts=True)
    weights = 1 + REPEATS * np.log(counts)
    # By this time every register is filled, but for one text in fifty.
    until = REGISTERS * (np.log(REGISTERS) + 4) / weights.sum()
    while True:
        alive, state, time = np.arange(len(elements)), elements, np.zeros(len(elements))
        times, places, owners = [], [], []
        while len(alive):
            state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
            uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
            time = time - np.log(uniform) / weights[alive]
            early = time < until
            alive, state, time = alive[early], state[early], time[early]
            times.append(time)
            places.append((state * MIX >> np.uint64(33)) % np.uint64(REGISTERS))
            owners.append(alive)
        times, places, owners = map(np.concatenate, (times, places, owners))
        order = np.argsort(times)
        filled, first = np.unique(places[order], return_index=True)
        if len(filled) == REGISTERS:
            return (_mixed(elements[owners[order[first]]] ^ MIX) >> np.uint64(48)).astype(">u2")
        until *= 2


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if the sets of their ``words``-word shingles have a Jaccard similarity of
    ``similarity`` or more; a group is everything that links connect, named for its smallest
    ``doc_id``. A text of fewer words is one shingle. Null texts and texts without words are alike
    to nothing and form groups of their own. Rows without an id are grouped like others; a group
    of such rows alone has a null name. Each row that repeats an id is grouped by its own text.
    Other columns are ignored.
    """
    return grouped_rows(docs, words, similarity).select("doc_id", "group_id")


def row_key() -> Column:
    """A hash of id and text, which only rows that repeat both share."""
    return F.xxhash64("doc_id", text_hash(F.col("text")))


def grouped_rows(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """As ``group_near_duplicates``, with the ``row_key`` of each row as ``row`` and its ``group``.

    ``group`` tells groups apart whatever their ids are. It is null for texts without words.
    """
    texts = stored(_signatures(docs, words), "signatures")
    # Texts of the same words count once from here on, known by the digest of their shingles.
    distinct = texts.where("signature is not null").groupBy("content").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("row", "signature")).alias("one"))
    distinct = stored(distinct.select("content", "least_id", "one.*"), "distinct-texts")
    pairs = stored(_neighbours(distinct).distinct(), "candidates")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    pairs = pairs.where("a <> b")
    chosen = distinct.join(nodes, "content", "left_semi").select("row")
    shingles = stored(_shingle_sets(docs, chosen, words), "shingles")
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(_verified(first, shingles, similarity), "first-links")
    groups = stored(connected_components(links), "first-groups")
    others = pairs.join(first, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        others = others.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    apart = F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
    links = links.unionByName(_verified(others.where(apart).select("a", "b"), shingles, similarity))
    groups = stored(connected_components(links), "groups")
    missed = _verified(_pairs_between_groups(distinct, groups, shingles, similarity), shingles, similarity)
    missed = stored(missed, "missed-links")
    if not missed.isEmpty():
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed)
        groups = stored(connected_components(links), "all-groups")
    ids = distinct.select(F.col("content").alias("node"), "least_id")
    names = stored(groups.join(ids, "node").groupBy("component").agg(F.min("least_id").alias("name")), "names")
    named = groups.join(names, "component").select(F.col("node").alias("content"), "component", "name")
    one = distinct.select("content", "least_id").join(named, "content", "left").select(
        "content", F.coalesce("component", "content").alias("group"),
        F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("name")).alias("group_id"))
    return texts.join(one, "content", "left").select(
        "doc_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        "row", "group")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = ShingleHasher(words)
        for batch in batches:
            contents, signatures = [], []
            for text in batch["text"]:
                shingles = shingles_of(text.as_py())
                some = len(shingles) > 0
                contents.append(_digest(shingles) if some else None)
                signatures.append(signature(shingles).tobytes() if some else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(contents, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "row", "content", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", row_key().alias("row"), "text")
    return rows.mapInArrow(returning_memory(sign), f"doc_id {kind}, row long, content binary, signature binary")


def _neighbours(texts: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts that agree in a band and are neighbours in the order from it on.

    A text at either end of a task, whose neighbour may lie in another one, is paired with itself.
    """
    twice = F.concat("signature", "signature")
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.concat(
        F.unhex(F.lpad(F.hex(k), 2, "0")), F.substring(twice, k * 2 * BAND + 1, F.lit(2 * DEPTH))))
    ordered = texts.select("content", F.explode(keys).alias("key")).repartitionByRange("key", "content")
    ordered = ordered.sortWithinPartitions("key", "content")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            if last is None:
                yield pa.RecordBatch.from_arrays([batch["content"][:1]] * 2, ["one", "other"])
            last = batch.slice(batch.num_rows - 1)
            width = 1 + 2 * DEPTH
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint8).reshape(-1, width)[:, : 1 + 2 * BAND]
            same = pa.array((keys[1:] == keys[:-1]).all(axis=1))
            ids = rows["content"]
            yield pa.RecordBatch.from_arrays([ids[:-1].filter(same), ids[1:].filter(same)], ["one", "other"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([last["content"]] * 2, ["one", "other"])

    pairs = ordered.mapInArrow(returning_memory(pair), "one binary, other binary")
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))


def _pairs_between_groups(texts: DataFrame, groups: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different groups, with every pair that is alike and shares a band."""
    grouped = texts.join(groups.withColumnRenamed("node", "content"), "content", "left").select(
        "content", "signature", F.xxhash64(F.coalesce("component", "content")).alias("group"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * 2 * BAND + 1, F.lit(2 * BAND))))
    bands = stored(grouped.select("content", "group", F.explode(keys).alias("band")), "bands")
    mixed = bands.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    mixed = stored(mixed.select("band"), "mixed-bands")
    members = bands.join(mixed, "band", "left_semi").select("content", "group").distinct()
    members = stored(members.join(shingles, "content"), "members-of-mixed-bands")
    rare = stored(_rarest_shingles(members, similarity), "rarest-shingles")
    # In each list of texts with a shingle, those of the largest group need no look at each other.
    lists = rare.groupBy("shingle", "group").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups"))
    lists = stored(lists.where("groups > 1").select("shingle", "main"), "shared-shingles")
    rare = stored(rare.join(lists, "shingle").withColumn("away", F.col("group") != F.col("main")).drop("main"), "lists")
    smaller, larger = rare.where("first").alias("s"), rare.alias("l")
    # So many shingles can still be shared from the first common one on.
    rest = F.least(F.expr("s.size - s.place"), F.expr("l.size - l.place"))
    # A shingle turns one bit of its text's sketch, so sketches differ in no more bits than texts in shingles.
    differing = reduce(Column.__add__, (F.bit_count(F.col(f"s.sketch{k}").bitwiseXOR(F.col(f"l.sketch{k}"))) for k in range(SKETCH)))
    near = (F.expr("s.shingle = l.shingle and s.group <> l.group and s.size <= l.size")
            & (F.col("s.size") >= F.col("l.size") * similarity - 1e-6)
            & (rest * (1 + similarity) >= F.expr("s.size + l.size") * similarity - 1e-6)
            & (differing * (1 + similarity) <= F.expr("s.size + l.size") * (1 - similarity) + 1e-6))
    ends = F.least("s.content", "l.content").alias("a"), F.greatest("s.content", "l.content").alias("b")
    found = smaller.where("away").join(larger, near).select(*ends)
    return found.unionByName(smaller.where("not away").join(larger.where("away"), near).select(*ends)).distinct()


def _rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The shingles of each text of which an equally long or shorter text that is alike has one.

    They are numbered by ``place``, the rarest first. Of the smaller of two such texts, the shared
    one is even among those marked ``first``. Any order that all texts follow finds every pair; the
    rarest first, counted over all ``texts``, finds few others.
    """
    drop = np.uint32(32 - COUNTED_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for one in batch["shingles"]:
                np.add.at(counts, np.frombuffer(one.as_buffer(), np.uint32) >> drop, 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    counted = texts.select("shingles").mapInArrow(returning_memory(count), "slot int, n long")
    counted = counted.groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    # Only their order matters, and the ranks of the counts take half the room.
    common = np.zeros(1 << COUNTED_BITS, np.int32)
    common[counted["slot"].to_numpy()] = np.unique(counted["n"].to_numpy(), return_inverse=True)[1] + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, sizes, kept, first, sketches = [], [], [], [], []
            for one in batch["shingles"]:
                own = np.frombuffer(one.as_buffer(), np.uint32)
                size = len(own)
                kept.append(size - int(np.ceil(similarity * size - 1e-6)) + 1)
                first.append(size - int(np.ceil(2 * similarity / (1 + similarity) * size - 1e-6)) + 1)
                chosen.append(own[np.lexsort((own, common[own >> drop]))][: kept[-1]])
                kept[-1] = len(chosen[-1])
                sizes.append(size)
                odd = np.bincount(own % np.uint32(64 * SKETCH), minlength=64 * SKETCH) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            if not kept:
                continue
            owner = np.repeat(np.arange(len(kept)), kept)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(kept) - kept, kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(chosen).view(np.int32)), batch["content"].take(pa.array(owner)),
                 batch["group"].take(pa.array(owner)), pa.array(np.array(sizes, np.int32)[owner]),
                 pa.array(place.astype(np.int32)), pa.array(place < np.array(first)[owner]),
                 *map(pa.array, np.array(sketches)[owner].T.copy())],
                ["shingle", "content", "group", "size", "place", "first", *names])

    names = [f"sketch{k}" for k in range(SKETCH)]
    return texts.mapInArrow(returning_memory(choose), ", ".join([
        "shingle int, content binary, group long, size int, place int, first boolean", *(f"{n} long" for n in names)]))


def _shingle_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """The sorted distinct shingles of the chosen rows' texts, as 32-bit hashes in one binary."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles_of = ShingleHasher(words)
        for batch in batches:
            hashes = [shingles_of(text.as_py()) for text in batch["text"]]
            sets = [np.unique(h >> np.uint64(32)).astype(np.uint32).tobytes() for h in hashes]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_digest, hashes), pa.binary()), pa.array(sets, pa.binary())], ["content", "shingles"])

    rows = docs.select(row_key().alias("row"), "text").join(chosen.hint("shuffle_hash"), "row", "left_semi")
    sets = rows.select("text").mapInArrow(returning_memory(shingle), "content binary, shingles binary")
    return sets.groupBy("content").agg(F.max("shingles").alias("shingles"))


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles are at least so similar."""
    def shared_part(one: np.ndarray, other: np.ndarray) -> float:
        both = np.concatenate([one, other])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / (len(both) - shared)

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(one.as_buffer(), np.uint32) for one in batch[end]] for end in ("a_set", "b_set")]
            found = pa.array([shared_part(*two) >= similarity for two in zip(*sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch[end].filter(found) for end in ("a", "b")], ["a", "b"])

    for end in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("content").alias(end), F.col("shingles").alias(f"{end}_set")), end)
    return pairs.select("a", "b", "a_set", "b_set").mapInArrow(returning_memory(alike), "a binary, b binary")
