"""Toxicity scores from a lexicon that is learned from labelled documents.

The lexicon holds word stems that occur in toxic documents and hardly ever in others, except where
those quote them. The words of a text are run through a Levenshtein automaton intersected with the trie of the stems,
so inflected and misspelled terms count too. The words around a term tell quotation and report
from abuse. A logistic regression turns these counts into a score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.common import stored

WORD = re.compile(r"\w+")
#: A stem has at least so many letters, and at least so many before misspellings count.
SHORTEST_STEM, SHORTEST_MISSPELLED = 4, 5
LONGEST_STEM = 16
#: With one label in ten toxic, so many documents with a stem are hardly all toxic by chance.
FEWEST_DOCUMENTS = 8
#: So many times more toxic documents than others have a stem, both counts raised by a half.
LEAST_RATIO = 16
#: Words on either side of a term that are searched for signs of quotation.
CONTEXT_WORDS = 6
REPORTING = {"said", "says", "called", "calls", "wrote", "writes", "quote", "quoted", "quotes",
             "word", "term", "insult", "slur"}
OPENING, CLOSING = re.compile(r"[\"“„«‹]"), re.compile(r"[\"”“»›]")
REMEMBERED_WORDS = 200_000
FEATURES = ("abuse", "misspelled", "quoted")


class MisspellingTrie:
    """Stems in a trie, walked together with the Levenshtein automaton of distance one.

    A state is the set of trie nodes that a read prefix can stand for, each with the edits spent.
    States and their transitions are made when they are first needed.
    """

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.depth, self.ends = [0], set()
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            self.ends.add(node)
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, nodes: set[tuple[int, int]]) -> frozenset:
        """``nodes`` and those reached by leaving out a letter of the stem."""
        skipped = {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values()}
        return frozenset(nodes | skipped)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        found = self.steps.get((state, letter))
        if found is None:
            after = set()
            for node, edits in state:
                following = self.children[node]
                if letter in following:
                    after.add((following[letter], edits))
                if not edits:
                    after.add((node, 1))
                    after.update((child, 1) for child in following.values())
            if len(self.steps) > REMEMBERED_WORDS:
                self.steps.clear()
            found = self.steps[state, letter] = self._closed(after)
        return found

    def match(self, word: str) -> str | None:
        """``exact`` for a stem with any ending, ``near`` for a stem with one misspelling."""
        state = self.start
        for letter in word:
            state = self._step(state, letter)
            if not state:
                return None
            if any(not edits and node in self.ends for node, edits in state):
                return "exact"
        near = any(node in self.ends and self.depth[node] >= SHORTEST_MISSPELLED for node, _ in state)
        return "near" if near else None


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, the innocent look-alikes of its stems, and the weights of the counts."""

    stems: tuple[str, ...]
    innocent: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0


class _Matches(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.trie, self.innocent = MisspellingTrie(list(model.stems)), model.innocent

    def __missing__(self, word: str) -> str | None:
        kind = self.trie.match(word)
        found = self[word] = None if kind == "near" and word in self.innocent else kind
        return found


def _terms(text: str, matches: _Matches) -> list[tuple[str, str, bool]]:
    """Lexicon terms of a text: the word, how it matched, and whether it is quoted."""
    if len(matches) > REMEMBERED_WORDS:
        matches.clear()
    lowered = text.lower()
    words = WORD.findall(lowered)
    hits = [i for i, kind in enumerate(map(matches.__getitem__, words)) if kind]
    if not hits:
        return []
    places = [m.span() for m in WORD.finditer(lowered)]
    found = []
    for i in hits:
        low, high = max(0, i - CONTEXT_WORDS), min(len(words), i + CONTEXT_WORDS + 1)
        quoted = _in_marks(lowered, places, i) or not REPORTING.isdisjoint(words[low:high])
        found.append((words[i], matches[words[i]], quoted))
    return found


def _in_marks(lowered: str, places: list[tuple[int, int]], i: int) -> bool:
    """Whether quotation marks open before the word number ``i`` and close after it."""
    low, high = max(0, i - CONTEXT_WORDS), min(len(places), i + CONTEXT_WORDS + 1)
    before = lowered[places[low][0] : places[i][0]]
    after = lowered[places[i][1] : places[high - 1][1] + 1]
    return len(OPENING.findall(before)) % 2 == 1 and CLOSING.search(after) is not None


def _unquoted_words(lowered: str) -> set[str]:
    """The words of a text that stand outside quotation and report at least once."""
    words = WORD.findall(lowered)
    reported = {k for i, w in enumerate(words) if w in REPORTING for k in range(i - CONTEXT_WORDS, i + CONTEXT_WORDS + 1)}
    plain = [i for i in range(len(words)) if i not in reported]
    if OPENING.search(lowered):
        places = [m.span() for m in WORD.finditer(lowered)]
        plain = [i for i in plain if not _in_marks(lowered, places, i)]
    return {words[i] for i in plain}


def term_counts(model: ToxicityModel, text: Column) -> Column:
    """A struct with the numbers of abusive, misspelled and quoted terms in each whole text."""
    made: list[_Matches] = []

    @F.pandas_udf(", ".join(f"{f} double" for f in FEATURES))
    def count(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(_Matches(model))
        rows = []
        for t in texts:
            kinds = Counter("quoted" if quoted else kind for _, kind, quoted in _terms(t or "", made[0]))
            rows.append([float(kinds[k]) for k in ("exact", "near", "quoted")])
        pa.default_memory_pool().release_unused()  # Spark keeps idle workers, and Arrow what they once needed
        return pd.DataFrame(rows, columns=FEATURES, dtype="float64")

    return count(text)


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learns a model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they belong to.

    At most ``most_rows`` labelled documents are used, chosen by a hash of their id. Every stem that
    marks toxic ones among them is kept; so many documents hold few enough for every task. Null
    labels and texts are left out. Without toxic examples every score is 0.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    chosen = chosen.select("doc_id", F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
    sample = stored(
        docs.where(F.col("text").isNotNull()).select("doc_id", "text")
        .join(F.broadcast(chosen.limit(most_rows)), "doc_id"),  # a bounded number of short rows
        "labelled",
    )
    stems = _stems(sample)
    if not stems:
        return ToxicityModel((), intercept=-20.0)
    model = ToxicityModel(tuple(stems))
    model = ToxicityModel(model.stems, frozenset(_look_alikes(sample.where("toxic = 0"), model)))
    counts = term_counts(model, F.col("text"))
    rows = sample.select("toxic", *(_damped(counts[f]).alias(f) for f in FEATURES))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(rows)
    return ToxicityModel(model.stems, model.innocent, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def _damped(count: Column) -> Column:
    """The first term tells most; more of them add little."""
    return count / (count + 0.25)


def _stems(sample: DataFrame, least: int = FEWEST_DOCUMENTS) -> list[str]:
    """Beginnings of words that mark toxic documents, at least ``least`` of them, however many there are.

    Other documents count against a stem only where they use it themselves, not where they quote it.
    """
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                lowered = text.as_py().lower()
                words = set(WORD.findall(lowered)) if toxic.as_py() else _unquoted_words(lowered)
                counts[toxic.as_py()].update({w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)})
            stems = [*counts[0], *counts[1]]
            toxic = [0] * len(counts[0]) + list(counts[1].values())
            clean = list(counts[0].values()) + [0] * len(counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(stems), pa.array(toxic), pa.array(clean)], ["stem", "toxic", "clean"])

    counts = sample.where("toxic in (0, 1)").mapInArrow(beginnings, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    pure = counts.where((F.col("toxic") >= least) & (F.col("toxic") + 0.5 >= (F.col("clean") + 0.5) * LEAST_RATIO))
    found = {r.stem: r.toxic for r in pure.collect()}
    stems: dict[str, int] = {}
    for stem in sorted(found):
        shortest = next((stem[:n] for n in range(SHORTEST_STEM, len(stem)) if stem[:n] in found), stem)
        if found[stem] >= 0.9 * found[shortest]:
            stems[shortest] = max(stems.get(shortest, 0), len(stem))
    # Of each family, the longest beginning that still covers most of its documents.
    chosen = {max((s for s in found if s.startswith(short) and len(s) <= size and found[s] >= 0.9 * found[short]),
                  key=len): found[short] for short, size in stems.items()}
    stems = sorted(chosen, key=lambda s: (-chosen[s], s))
    contexts = _contexts(sample.where("toxic = 1"), stems)
    return [s for s in stems if contexts.get(s, 0) >= least]


def _contexts(toxic: DataFrame, stems: list[str]) -> dict[str, int]:
    """After how many different words each stem occurs.

    Copies of one document repeat its rare words in the same place; real terms turn up anywhere.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, by_length = set(stems), sorted({len(s) for s in stems})
        for batch in batches:
            found = set()
            for text in batch["text"]:
                words = WORD.findall(text.as_py().lower())
                found.update((word[:n], before) for before, word in zip(["", *words], words)
                             for n in by_length if word[:n] in chosen)
            stem, before = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(stem, pa.string()), pa.array(before, pa.string())], ["stem", "before"])

    pairs = toxic.mapInArrow(find, "stem string, before string")
    return dict(pairs.groupBy("stem").agg(F.countDistinct("before")).collect())


def _look_alikes(clean: DataFrame, model: ToxicityModel) -> list[str]:
    """Words of clean documents that are one letter away from a stem."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _Matches(model)
        for batch in batches:
            words = {w for text in batch["text"] for w, kind, _ in _terms(text.as_py(), matches) if kind == "near"}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], ["word"])

    return [r.word for r in clean.mapInArrow(find, "word string").distinct().collect()]


def score(model: ToxicityModel, text: Column) -> Column:
    """How likely each whole text is toxic, from 0 to 1.

    Null and empty texts score as texts without any term.
    """
    if not model.stems:
        return F.lit(0.0)
    counts = term_counts(model, text)
    linear = sum((_damped(counts[f]) * w for f, w in zip(FEATURES, model.weights)), F.lit(model.intercept))
    return 1 / (1 + F.exp(-linear))
