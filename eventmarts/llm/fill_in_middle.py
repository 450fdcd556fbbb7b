"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix at two random places, and the middle moves to
the end, behind markers. Whether, where and in which order follows from a hash of the document's
id, so that a repeated run gives the same texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Texts are cut in parts of so many characters, and so many are worked on at once.
PART_CHARS = 250_000


def _units(parts: pa.StringArray) -> pa.ListArray:
    """The characters of each text as a list; the values share the memory of the texts."""
    data = np.frombuffer(b"".join(p.as_buffer() for p in parts), np.uint8)
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    sizes = pc.binary_length(parts).to_numpy()
    firsts = np.searchsorted(begins, np.concatenate([[0], np.cumsum(sizes)])).astype(np.int32)
    places = pa.py_buffer(np.append(begins, len(data)).astype(np.int32))
    values = pa.StringArray.from_buffers(len(begins), places, pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(firsts), values)


def _pieces(parts: pa.StringArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before its characters ``first`` and ``second``."""
    units = _units(parts)
    parents, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    ordinals = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets.cast(pa.int64()), parents))
    after_first = pc.greater_equal(ordinals, pc.take(first, parents))
    after_second = pc.greater_equal(ordinals, pc.take(second, parents))
    roles = pc.invert(after_first), pc.and_not(after_first, after_second), after_second
    pieces = []
    for role in roles:
        counts = np.bincount(pc.filter(parents, role).to_numpy(), minlength=len(parts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), ""))
    return pieces


def rearranged(rows: pa.Table, markers: tuple[str, str, str]) -> pa.Array:
    """The output of each row (``text``, ``form``, ``first``, ``second``); a long text is cut in parts."""
    parts, owners, begins = [], [], []
    for row, text in enumerate(rows["text"].to_pylist()):
        for begin in range(0, len(text) or 1, PART_CHARS):
            parts.append(text[begin : begin + PART_CHARS])
            owners.append(row)
            begins.append(begin)
    own, begin = pa.array(owners), pa.array(begins)
    cuts = [pc.subtract(pc.take(rows[name].combine_chunks(), own), begin) for name in ("first", "second")]
    offsets = pa.array(np.searchsorted(owners, np.arange(rows.num_rows + 1)).astype(np.int32))
    prefix, middle, suffix = (
        pc.binary_join(pa.ListArray.from_arrays(offsets, piece), "") for piece in _pieces(pa.array(parts, pa.string()), *cuts))
    before_prefix, before_suffix, before_middle = markers
    psm = pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, "")
    spm = pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, "")
    form = rows["form"].combine_chunks()
    return pc.if_else(pc.equal(form, "plain"), rows["text"].combine_chunks(), pc.if_else(pc.equal(form, "psm"), psm, spm))


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``text``, ``form``, ``first``, ``second``, ``output``.

    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` in the form ``spm``
    (suffix, prefix, middle), the others in the form ``psm``. Their middle begins after ``first``
    characters and ends after ``second``; any piece may be empty. The rest keeps its text, in the
    form ``plain``, as do empty texts and those that contain a marker. A null text becomes an empty
    one, a null id hashes as an empty text, rows with the same id are cut by the same hash, and
    other columns are ignored.
    """
    if any(m[:k] == m[-k:] for m in markers for k in range(1, len(m))) or len({*markers, ""}) < 4:
        raise ValueError("markers must differ, and none may end as it begins")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = (text == "") | (h3 % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains(text, F.lit(marker))
    places = F.char_length("text") + 1
    rows = docs.select("doc_id", text.alias("text"), F.when(plain, "plain").when(h4 % 100 < suffix_first_percent, "spm")
                       .otherwise("psm").alias("form"), h1.alias("h1"), h2.alias("h2"))
    rows = rows.select("doc_id", "text", "form", F.least(F.col("h1") % places, F.col("h2") % places).alias("first"),
                       F.greatest(F.col("h1") % places, F.col("h2") % places).alias("second"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(sizes // PART_CHARS, prepend=-1, append=-1))
            for start, end in zip(edges, [*edges[1:], batch.num_rows]):
                if start < end:
                    some = pa.Table.from_batches([batch.slice(start, end - start)])
                    output = rearranged(some, markers)
                    yield from some.append_column("output", output).combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"doc_id {kind}, text string, form string, first long, second long, output string")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    before_prefix, before_suffix, before_middle = markers

    def pieces(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.char_length(one) + len(second) + 1)
        other = F.substring_index(rest, before_middle, 1)
        return one, other, F.substr(rest, F.char_length(other) + len(before_middle) + 1)

    prefix, suffix, middle = pieces(before_prefix, before_suffix)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = pieces(before_suffix, before_prefix)
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(F.concat(prefix, middle, suffix))
