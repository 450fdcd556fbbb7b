"""How far the word use of sources in one language lies apart, in exact whole numbers.

The share of a term in a source depends only on how often the source uses it. So it is enough to
know, for two sources, how many terms have count level a in the one and b in the other. Terms are
dealt to blocks. In a block every pair of source and level is an indicator column over the terms;
the columns' transpose times the columns gives all these joint tables at once. Each entry is then
priced once, and the prices are summed over the blocks.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.llm.common import stored

#: A term must occur in so many documents of its language.
LEAST_DOCUMENTS = 10
#: Shares are whole numbers of this part.
SHARE = 1_000_000_000
#: Terms in a block, columns multiplied at once, and counts held before they are handed on.
BLOCK_TERMS, BLOCK_COLUMNS, HELD_COUNTS = 512, 2048, 400_000

#: Every byte of a term to its lower case, every other one to a space. All bytes from 128 on are
#: parts of characters outside ASCII.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and of characters outside ASCII; only A to Z are lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """Documents and occurrences of each term by ``lang`` and ``source``, summed within a task only.

    A group without terms has one row, with a null term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                own, known = Counter(terms_of(text.as_py())), len(occurrences)
                occurrences.update(own)
                documents.update(own.keys())
                held += len(occurrences) - known
                if held > HELD_COUNTS:
                    yield from rows(groups)
                    groups, held = {}, 0
        yield from rows(groups)

    def rows(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            terms = list(occurrences)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                pa.array([*terms, None], pa.binary()).cast(pa.string()),
                pa.array([*(documents[t] for t in terms), 0], pa.int64()), pa.array([*occurrences.values(), 0], pa.int64())],
                ["lang", "source", "term", "docs", "count"])

    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return named.mapInArrow(count, "lang string, source string, term string, docs long, count long")


def share(count: Column, total: Column) -> Column:
    """The smoothed share of a term, where ``total`` is the sum of all smoothed counts."""
    wide = "decimal(20,0)"
    return F.lit(1) + F.call_function("div", (count + 2).cast(wide) * F.lit(SHARE).cast("decimal(10,0)"), total.cast(wide))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = 10) -> DataFrame:
    """How each source of ``docs`` (``lang``, ``source``, ``text``) differs from others and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In the part ``pair``
    the items are all other sources of the language, with the divergence over all kept terms; in
    the part ``term``, the ``top`` terms that the source uses more than its language does. Null
    values count as empty texts. Groups without terms have all terms at count 0, and where a
    language keeps no terms its sources differ by 0. Repeated rows count as often as they occur;
    other columns are ignored. A task holds the counts of one block of terms over all sources of
    one language, so memory grows with the number of sources, not of documents.
    """
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    terms = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"),
        F.collect_list(F.struct("source", "count")).alias("sources")), "terms")
    kept = terms.where(F.col("term").isNotNull() & (F.col("docs") >= least_documents))
    named = terms.where("term is null").select("lang", F.explode("sources.source").alias("source"))
    langs = terms.groupBy("lang").agg(
        F.count(F.when(F.col("term").isNotNull() & (F.col("docs") >= least_documents), 1)).alias("terms"),
        F.sum(F.when(F.col("docs") >= least_documents, F.col("count"))).alias("count"))
    sums = kept.select("lang", F.explode("sources").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.count").alias("count"))
    groups = named.join(sums, ["lang", "source"], "left").join(langs.select("lang", "terms"), "lang")
    groups = stored(groups.select("lang", "source", "terms", (F.coalesce("count", F.lit(0)) + 2 * F.col("terms")).alias("total")), "groups")
    langs = langs.select("lang", (F.col("count") + 2 * F.col("terms")).alias("lang_total"))
    # Ranked apart, the limit on terms is applied before they are brought together.
    return _ranked(_pairs(kept, groups)).unionByName(_ranked(_terms(kept, groups, langs)).where(F.col("rank") <= top))


def _ranked(items: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(order))


def _terms(kept: DataFrame, groups: DataFrame, langs: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does."""
    used = kept.join(langs, "lang").select(
        "lang", "term", share(F.col("count"), F.col("lang_total")).alias("q"), F.explode("sources").alias("own"))
    used = used.select("lang", "term", "q", "own.*").where("count > 0").join(groups, ["lang", "source"])
    used = used.withColumn("p", share(F.col("count"), F.col("total"))).where("p > q")
    return used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       divergence(F.col("p"), F.col("q")).alias("value"))


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language over all kept terms."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")
    sizes = groups.groupBy("lang").agg(F.max(blocks).alias("blocks"))
    dealt = kept.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "sources")
    totals = groups.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select("lang", "block", "source", "total")

    def price(key: tuple[pa.Scalar, ...], terms: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("source")
        names = totals["source"].to_pylist()
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((terms.num_rows, len(names)), np.int64)
        for row, sources in enumerate(terms["sources"].to_pylist()):
            for own in sources:
                counts[row, place[own["source"]]] = own["count"]
        values = block_divergence(counts, totals["total"].to_pylist())
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        named = pa.array(names, pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": named.take(pa.array(one)),
                         "item": named.take(pa.array(other)), "value": pa.array(values[one, other])})

    priced = dealt.groupBy("lang", "block").cogroup(totals.groupBy("lang", "block")).applyInArrow(
        price, "lang string, source string, item string, value long")
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")


def block_divergence(counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """Summed divergence of every two sources over the terms of a block (terms by sources)."""
    columns, owners, shares = [], [], []
    for source in range(counts.shape[1]):
        levels, codes = np.unique(counts[:, source], return_inverse=True)
        columns.append(codes[:, None] == np.arange(len(levels)))
        owners.append(np.full(len(levels), source))
        shares.append(np.array([1 + SHARE * (int(level) + 2) // totals[source] for level in levels], np.int64))
    values = np.zeros((counts.shape[1],) * 2, np.int64)
    if not len(counts):
        return values
    # Sums of so few ones and zeros are exact in 32-bit floats.
    one_hot, owner, level_share = np.hstack(columns).astype(np.float32), np.concatenate(owners), np.concatenate(shares)
    for a in range(0, one_hot.shape[1], BLOCK_COLUMNS):
        for b in range(a, one_hot.shape[1], BLOCK_COLUMNS):
            joint = one_hot[:, a : a + BLOCK_COLUMNS].T @ one_hot[:, b : b + BLOCK_COLUMNS]
            left, right = np.nonzero(joint)
            p, q = level_share[a + left], level_share[b + right]
            priced = joint[left, right].astype(np.int64) * ((p - q) ** 2 // (p + q))
            np.add.at(values, (owner[a + left], owner[b + right]), priced)
            if a != b:
                np.add.at(values, (owner[b + right], owner[a + left]), priced)
    return values
