"""Byte-pair encoding and decoding of whole texts.

The vocabulary is a tokenizer definition in JSON, as public tokenizers publish it. A text is
split into words, and each distinct word is merged once per worker: the pair of neighbouring
parts with the lowest rank is joined, leftmost first, until no pair has a rank.
"""

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from eventmarts.llm.common import returning_memory

#: Splits a text into words, as byte-level tokenizers do unless their definition says otherwise.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: In UTF-8, texts of these bytes alone have characters below U+0500, on which libraries agree.
SETTLED_BYTES = bytes(range(0xD4))
#: Words of up to so many bytes are merged in one short array, longer ones with a heap.
SHORT_WORD = 48
#: Distinct words that a worker remembers; as many older ones stay until they are due again.
REMEMBERED_WORDS = 160_000
#: A pair of ids, and a rank with the id of the joined part, are each packed into one integer.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_RANK = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Token ids by word, filled in as words are asked for."""

    def __init__(self, merge, older: dict[str, tuple[int, ...]]):
        super().__init__()
        self.merge, self.older = merge, older

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = self.older.get(word) or self.merge(word)
        return ids


class BytePairCodec:
    """Encoder and decoder of one tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = model["vocab"]
        letters = byte_letters()
        ending = model.get("end_of_word_suffix") or ""
        self.first = [vocabulary.get(letters[b]) for b in range(256)]
        self.last = [vocabulary.get(letters[b] + ending) for b in range(256)]
        self.pairs = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair = vocabulary[left] << ID_BITS | vocabulary[right]
            self.pairs.setdefault(pair, rank << ID_BITS | vocabulary[left + right])
        self.ids = list(range(max(vocabulary.values()) + 1))
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        self.added_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")"
        ) if added else None
        bytes_of = {letter: b for b, letter in letters.items()}
        self.bytes_of_id = {
            i: bytes(bytes_of[c] for c in t.removesuffix(ending)) for t, i in vocabulary.items()
        } | {i: t.encode() for t, i in added.items()}
        self.normalizes = bool(spec.get("normalizer"))
        self.splitter = _word_pattern(spec["pre_tokenizer"])
        self.pattern = regex.compile(self.splitter)
        self.words = _Words(self._merge, {})

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; a null text has none."""
        if not text:
            return []
        if len(self.words) > REMEMBERED_WORDS:
            self.words = _Words(self._merge, dict(self.words))
        if self.added_pattern is None or not self.added_pattern.search(text):
            return list(chain.from_iterable(map(self.words.__getitem__, self._split(text))))
        ids: list[int] = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                ids.extend(chain.from_iterable(map(self.words.__getitem__, self._split(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of_id.__getitem__, ids)).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        if self.normalizes:
            # Letters are lowered one by one, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if text.isascii() or not text.encode().translate(None, SETTLED_BYTES):
            return self.pattern.findall(text)
        return self.exact_pattern.findall(text)

    @functools.cached_property
    def exact_pattern(self) -> regex.Pattern:
        """The word pattern with letters and digits as the tokenizers library knows them."""
        return regex.compile(
            self.splitter.replace(r"[\p{L}]", r"\p{L}").replace(r"[\p{N}]", r"\p{N}")
            .replace(r"[^\p{White_Space}\p{L}\p{N}]", f"[^\\p{{White_Space}}{_members('L')}{_members('N')}]")
            .replace(r"\p{L}", f"[{_members('L')}]").replace(r"\p{N}", f"[{_members('N')}]"))

    def _merge(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        first = self.first
        parts = [first[b] for b in data]
        parts[-1] = self.last[data[-1]]
        merged = self._merge_short(parts) if len(parts) <= SHORT_WORD else self._merge_long(parts)
        return tuple(map(self.ids.__getitem__, merged))  # one object per id, however many words

    def _merge_short(self, parts: list[int]) -> list[int]:
        """Joins the lowest-ranked neighbours in place, keeping the ranks beside the parts."""
        rank_of = self.pairs.get
        ranks = [rank_of(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_RANK:
            at = ranks.index(best)
            whole = parts[at] = best & ID_MASK
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << ID_BITS | whole, NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of(whole << ID_BITS | parts[at + 1], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, in n log n steps: a heap over linked parts."""
        rank_of, size = self.pairs.get, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = (a << ID_BITS | b for a, b in zip(parts, parts[1:]))
        heap = [(rank, i, pair) for i, pair in enumerate(pairs) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            best, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or parts[i] << ID_BITS | parts[j] != pair:
                continue
            parts[i], parts[j] = best & ID_MASK, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size:
                    pair = parts[left] << ID_BITS | parts[right]
                    if (rank := rank_of(pair)) is not None:
                        heapq.heappush(heap, (rank, left, pair))
        return [p for p in parts if p >= 0]


def _word_pattern(splitter: dict) -> str:
    steps = splitter.get("pretokenizers", [splitter])
    own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
    # The library's white space is Unicode's White_Space; this module's \s has a few more.
    return (own[0] if own else BYTE_LEVEL_WORDS).replace(r"[^\s", r"[^\p{White_Space}").replace(
        r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")


@functools.cache
def _members(category: str) -> str:
    """Ranges of the characters that the tokenizers library counts to a Unicode category."""
    split = pre_tokenizers.Split(Regex(rf"\p{{{category}}}+"), "removed", invert=True)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    runs = (run for run, _ in split.pre_tokenize_str(every))
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in runs)


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a definition, built once per worker."""
    return BytePairCodec(definition)


def read_definition(path: str) -> str:
    """A tokenizer definition, a file of a few megabytes, as text to send with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row's whole ``text``.

    Null and empty texts give an empty array; repeated rows stay repeated; other columns of
    ``docs`` are ignored. Strings of special tokens inside a text become those tokens.
    """
    docs = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            for part in _portions(batch):
                yield _encoded(own, part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(returning_memory(encode), f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with the ``text`` that the tokens spell."""
    encoded = encoded.select("doc_id", "token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            for part in _portions(batch):
                yield _decoded(own, part)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(returning_memory(decode), f"doc_id {kind}, token_ids array<int>, text string")


def recode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """What ``decode_documents`` gives for ``encode_documents``, with both done by one worker per task."""
    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            for part in _portions(batch):
                yield _decoded(own, _encoded(own, part))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(returning_memory(recode), f"doc_id {kind}, token_ids array<int>, text string")


def _encoded(own: BytePairCodec, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.array([own.encode(t) for t in rows["text"].to_pylist()], pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([rows["doc_id"], ids], ["doc_id", "token_ids"])


def _decoded(own: BytePairCodec, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids = rows["token_ids"].flatten().to_numpy().tolist()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(rows["token_ids"]), 0).to_numpy()).tolist()
    texts = pa.array([own.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.string())
    return pa.RecordBatch.from_arrays([rows["doc_id"], rows["token_ids"], texts], ["doc_id", "token_ids", "text"])


def _portions(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that only some texts at a time exist as Python objects."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
