"""Derived web-archive records: metadata and plain text of archived responses.

Every response record gives two further records that refer to it: a ``metadata`` record with its
source headers and digests, and a ``conversion`` record with its text. Identifiers follow from the
response's own, so a repeated run writes the same records.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.page_text import page_text

LINE_END = "\r\n"
KINDS = ("metadata", "conversion")


def digest(text: Column) -> Column:
    """A labelled digest of a text's UTF-8 bytes, as archive headers carry it."""
    return F.concat(F.lit("sha256:"), F.sha2(text, 256))


def record_id(*parts: Column) -> Column:
    """An identifier that depends on ``parts`` alone."""
    name = F.sha2(F.concat_ws("\n", *parts), 256)
    pieces = [F.substring(name, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), pieces[0], F.lit("-"), pieces[1], F.lit("-8"), pieces[2], F.lit("-8"),
                    pieces[3], F.lit("-"), pieces[4], F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """One ``metadata`` and one ``conversion`` record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (ISO 8601 text), ``http_headers``
    (status line and header lines) and ``payload`` (the page's markup). Returns ``record_id``,
    ``type``, ``refers_to``, ``target_uri``, ``date``, ``content_type``, ``content``,
    ``block_digest`` and ``source_digest`` (of the response's payload).

    Null payloads and headers count as empty; a null identifier is replaced by one that depends on
    address, date and payload; header fields that are null are left out of the written record.
    Repeated rows give repeated records; other columns are ignored.
    """
    @F.pandas_udf("string")
    def plain(pages: pd.Series) -> pd.Series:
        return pages.map(page_text)

    payload, headers = (F.coalesce(F.col(c), F.lit("")) for c in ("payload", "http_headers"))
    source = responses.select(
        F.coalesce("record_id", record_id(F.col("target_uri"), F.col("date"), payload)).alias("refers_to"),
        "target_uri", "date", digest(payload).alias("source_digest"),
        F.octet_length(payload).alias("length"), headers.alias("headers"), plain(payload).alias("text"))
    fields = F.concat(
        F.lit("sourceDigest: "), F.col("source_digest"), F.lit(LINE_END),
        F.lit("sourceLength: "), F.col("length").cast("string"), F.lit(LINE_END),
        # Each source header becomes a field of its own; the status line has no name and gets one.
        F.when(F.col("headers") == "", "").otherwise(F.concat(
            F.lit("sourceStatus: "), F.regexp_replace(F.rtrim("headers"), r"\r?\n(?=\S)", LINE_END + "source-"),
            F.lit(LINE_END))))
    kinds = F.array(
        F.struct(F.lit(KINDS[0]).alias("type"), F.lit("application/warc-fields").alias("content_type"), fields.alias("content")),
        F.struct(F.lit(KINDS[1]).alias("type"), F.lit("text/plain; charset=utf-8").alias("content_type"),
                 F.col("text").alias("content")))
    return source.select("*", F.inline(kinds)).select(
        record_id(F.col("refers_to"), F.col("type")).alias("record_id"), "type", "refers_to", "target_uri", "date",
        "content_type", "content", digest(F.col("content")).alias("block_digest"), "source_digest")


def written_record(version: str = "WARC/1.1") -> Column:
    """A derived record as it stands in an archive file, without the two line ends after it."""
    named = (("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
             ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
             ("Content-Type", "content_type"))
    lines = [F.concat(F.lit(f"{name}: "), F.col(column)) for name, column in named]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"))
    return F.concat(F.concat_ws(LINE_END, F.lit(version), *lines, length), F.lit(LINE_END * 2), F.col("content"))


def write_archive(records: DataFrame, path: str) -> None:
    """Writes records as compressed archive files, one per partition, into a new folder."""
    records.select(written_record()).write.option("lineSep", LINE_END * 2).option("compression", "gzip").text(path)
