"""Finding and removing passages of test items in training text.

The words of all items go into one suffix automaton, which knows every run of words that occurs
in an item. A document is read once, word by word, and the automaton tells how long the run
ending at each word is, and which items hold it.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import returning_memory, stored, with_fields

#: Bytes that belong to words, after A-Z are lowered: digits, a-z and all beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWERED = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
SPACED = bytes(b if WORD.match(bytes([b])) else 0x20 for b in LOWERED)
#: Items are matched in blocks of about so many words, which bounds a worker's automaton.
BLOCK_WORDS = 150_000

HITS = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and characters beyond ASCII, A-Z lowered."""
    return (text or "").encode().translate(SPACED).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A window is ``window`` consecutive words of an item, or a whole item of fewer words.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            numbered.append((item, words))
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: the items with the window that ends there, and short items with their length.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, words in numbered:
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._new({}, -1, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        else:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter runs of ``known``."""
        state = self._new(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = state
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _new(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest run that ends with ``word`` and occurs in an item."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of words inside windows (first, last; sorted, apart), and the items hit."""
        found, items = [], set()
        state = length = 0
        for at, word in enumerate(map(self.numbers.get, words)):
            if word is None:
                state = length = 0
                continue
            state, length = self.step(state, length, word)
            longest = 0
            if length >= self.window:
                longest = self.window
                items |= self.windows[self._window_state(state)]
            if self.short:
                above = state
                while above > 0:
                    for size, owners in self.short.get(above, {}).items():
                        if size <= length:
                            longest = max(longest, size)
                            items |= owners
                    above = self.link[above]
            if longest:
                first = at - longest + 1
                while found and found[-1][1] >= first - 1:
                    first = min(first, found.pop()[0])
                found.append((first, at))
        return found, items


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                       carried: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the words that repeat a window of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Adds ``n_words``,
    ``hits`` (ranges of word numbers, from 0) and ``items`` (ids as sorted text). Null and empty
    texts have no words, and items without words hit nothing; repeated rows and items with equal
    texts all count; of the other columns of ``docs`` those in ``carried`` are kept.

    The items are split into blocks by their number of words. Each block is matched in one pass
    over the documents; a benchmark of common size is one block.
    """
    return _matched(docs, items, window, carried)


def _matched(docs: DataFrame, items: DataFrame, window: int, carried: tuple[str, ...], cutting: bool = False) -> DataFrame:
    """What ``find_test_passages`` returns; ``cutting`` adds ``cleaned``, the text without its hits, null if it has none."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = n_bytes // (6 * BLOCK_WORDS) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.select("doc_id", "text", *carried)
    for k in range(blocks):
        texts = [tuple(row) for row in items.where(block == k).collect()]
        found = _match_block(stored(found, "matched") if k else found, texts, window, cutting and k == blocks - 1)
    return found


def _match_block(docs: DataFrame, texts: list[tuple[str, str]], window: int, cutting: bool) -> DataFrame:
    """``docs`` with the hits of one block of items, and those of earlier blocks if it has any.

    The worker that matches a text also cuts it: a second Python step would double each task's workers.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(texts, window)
        for batch in batches:
            none = [()] * batch.num_rows
            earlier = (batch["hits"].to_pylist(), batch["items"].to_pylist()) if "hits" in batch.schema.names else (none, none)
            counts, hits, items = [], [], []
            for text, known, before in zip(batch["text"], *earlier):
                words = words_of(text.as_py())
                found, hit = automaton.hits(words)
                counts.append(len(words))
                hits.append(_merged(found, [(h["first"], h["last"]) for h in known]))
                items.append(sorted(hit.union(before)))
            cleaned = [pa.array([_without(text.as_py(), h) if h else None for text, h in zip(batch["text"], hits)],
                                pa.string())] if cutting else []
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(counts, pa.int64()),
                 pa.array([[{"first": a, "last": b} for a, b in h] for h in hits],
                          pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string())), *cleaned],
                [*kept, "n_words", "hits", "items", *(["cleaned"] if cutting else [])])

    added = f"{HITS}, cleaned string" if cutting else HITS
    return docs.mapInArrow(returning_memory(match), with_fields(docs.select(*kept), added))


def _merged(one: list[tuple[int, int]], other: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not other:
        return one
    merged: list[tuple[int, int]] = []
    for first, last in sorted(one + other):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def remove_test_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                         most_covered: float = 0.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without passages of test items, and without documents that mostly consist of them.

    A hit range is cut out of the text, from its first to its last word. A document of whose
    words more than the share ``most_covered`` is hit is dropped whole. Returns ``doc_id``, the
    old ``text``, the columns in ``carried`` and ``cleaned``; documents without hits keep their text, nulls included.
    """
    found = _matched(docs, items, window, carried, cutting=True)
    n_hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.last - h.first + 1)")
    return found.where(n_hit <= F.col("n_words") * most_covered).select(
        "doc_id", "text", *carried, F.coalesce("cleaned", "text").alias("cleaned"))


def _without(text: str, hits: list[tuple[int, int]]) -> str:
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.translate(LOWERED))]
    kept, end = [], 0
    for first, last in hits:
        kept.append(data[end : places[first][0]])
        end = places[last][1]
    return b"".join([*kept, data[end:]]).decode()
