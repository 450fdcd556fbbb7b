"""Document fingerprints from terms that are neither too common nor too rare.

Terms within a band of document frequency form the lexicon. A fingerprint has one short hash for
each of several random subsets of the lexicon: the hash of the text's sorted distinct terms in
that subset. Equal texts agree in all hashes, and an edit changes only the hashes of subsets that
hold an edited term. Subsets of different sizes serve texts of different lengths.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.decontamination import words_of

#: Sizes of the subsets, as shares of the lexicon, and how many subsets there are of each size.
SIZES, OF_EACH_SIZE = (0.25, 0.06, 0.015, 0.004), 16
SUBSET_SHARES = np.repeat(SIZES, OF_EACH_SIZE)
#: Hexadecimal digits of one subset's hash; zeros stand for a text without terms of the subset.
DIGITS = 4
NO_TERMS = "0" * DIGITS


def lexicon(docs: DataFrame, least_share: float = 0.0005, most_share: float = 0.05) -> list[bytes]:
    """Terms that occur in at least ``least_share`` and at most ``most_share`` of all texts.

    Frequencies cover every row of ``docs``. Documents have D distinct terms on average, so the
    lexicon has at most D / ``least_share`` terms, however many documents there are. In corpora
    of a few documents a term must occur in two.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(set(words_of(text.as_py())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    n_docs = docs.count()
    counts = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where(F.col("n").between(max(2, least_share * n_docs), max(2, most_share * n_docs)))
    return sorted(bytes(r.term) for r in band.select("term").collect())


class _Fingerprinter:
    def __init__(self, terms: list[bytes]):
        self.codes = {term: i for i, term in enumerate(terms)}
        self.values = np.array([self._value(t) for t in terms], np.uint64)
        self.seeds = np.array([self._value(b"subset %d" % k) for k in range(len(SUBSET_SHARES))], np.uint64)
        self.limits = (SUBSET_SHARES * 2.0**64).astype(np.uint64)

    @staticmethod
    def _value(term: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(term, digest_size=8).digest(), "little")

    def __call__(self, text: str | None) -> str:
        words = set(words_of(text))
        codes = [c for c in map(self.codes.get, words) if c is not None]
        values = self.values[codes] if codes else np.array([self._value(w) for w in words], np.uint64)
        if not len(values):
            return NO_TERMS * len(SUBSET_SHARES)
        values.sort()
        mixed = (values[None, :] ^ self.seeds[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        inside = mixed < self.limits[:, None]
        return "".join(
            hashlib.blake2b(values[row].tobytes(), digest_size=DIGITS // 2).hexdigest() if some else NO_TERMS
            for row, some in zip(inside, inside.any(axis=1)))


def fingerprint(terms: list[bytes], text: Column) -> Column:
    """The fingerprint of each whole text, by the terms of a ``lexicon``.

    A text without any term of the lexicon is described by all of its words. Null and empty texts,
    and texts without words, share one fingerprint of zeros.
    """
    made: list[_Fingerprinter] = []

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(_Fingerprinter(terms))
        return texts.map(made[0]).astype(object)

    return of(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, which means equal fingerprints.

    For subsets of one size, this is the share of equal hashes among those where either text has
    terms. The size that shows most likeness counts: large subsets suit short texts, small subsets
    long ones. One more unequal hash is assumed, so that a lone common term says little.
    """
    shares = []
    for size in range(len(SIZES)):
        first, last = (1 + DIGITS * OF_EACH_SIZE * k for k in (size, size + 1))
        starts = F.sequence(F.lit(first), F.lit(last - DIGITS), F.lit(DIGITS))
        hash_at = lambda text, start: F.substring(text, start, F.lit(DIGITS))
        filled = F.filter(starts, lambda i: (hash_at(one, i) != NO_TERMS) | (hash_at(other, i) != NO_TERMS))
        equal = F.filter(filled, lambda i: hash_at(one, i) == hash_at(other, i))
        shares.append(F.size(equal) / (F.size(filled) + 1))
    return F.when(one == other, 1.0).otherwise(F.greatest(*shares))
