"""Personal data in texts: patterns propose spans, checksums confirm them, context sets their score.

Some kinds are told by their form and checksum alone: ``email``, ``ip``, ``card`` and ``phone``.
A span of these always counts; words nearby only raise its score. The others, ``iban``,
``national_id`` and ``local_phone``, count from a score of 0.5 on: a bank account number with a
right checksum has it by itself, a plain group of digits needs a word nearby that names it.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: How many characters on either side of a span are searched for words that name its kind.
CONTEXT_CHARS = 60
#: A span counts from this score on.
LEAST_SCORE = 0.5
#: A word nearby that names the kind adds so much to the score.
CONTEXT_SCORE = 0.35


class Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    confirmed: Callable[[str], bool]
    score: float
    context: re.Pattern


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number carries the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that a long text without one is passed over once."""
    free = 0  # a name cannot begin before this place
    for match in _DOMAIN.finditer(text):
        at = match.start()
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at:
            yield start, match.end()
            free = match.end()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and mod_97(account)


def _words(words: str) -> re.Pattern:
    return re.compile(rf"(?i)\b(?:{words})\b")


PHONE_WORDS = _words("phone|telephone|tel|mobile|call|fax|telefon|handy|téléphone|teléfono|móvil")

#: Patterns are written so that each reads a text once, however long its runs of digits are.
KINDS = (
    Kind("email", _emails, lambda text: True, 0.6, _words("e-?mail|mail|contact|write to|correo|courriel")),
    Kind("ip", _spans(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip, 0.6,
         _words("ip|address|host|server|login|adresse|dirección")),
    Kind("card", _spans(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.6,
         _words("card|credit|visa|mastercard|payment|karte|carte|tarjeta")),
    Kind("phone", _spans(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 8 <= len(_digits(text)) <= 15, 0.6, PHONE_WORDS),
    Kind("iban", _spans(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _is_account, 0.6,
         _words("iban|account|bank|konto|compte|cuenta")),
    Kind("national_id", _spans(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda text: text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000",
         0.3, _words("ssn|social security")),
    Kind("local_phone", _spans(r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|0)[0-9]{2,4}[ -/][0-9]{3,4}(?:[ -]?[0-9]{2,4})?(?![0-9.-])"),
         lambda text: 8 <= len(_digits(text)) <= 12, 0.3, PHONE_WORDS),
)
#: Kinds whose spans count without a word nearby.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, first character, end and score of every span, by kind in the order of ``KINDS``."""
    found = []
    for kind in KINDS:
        for start, end in kind.find(text):
            if not kind.confirmed(text[start:end]):
                continue
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            score = kind.score + (CONTEXT_SCORE if kind.context.search(near) else 0)
            if score >= LEAST_SCORE:
                found.append((kind.name, start, end, score))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in each text of ``docs`` (``doc_id``, ``text``).

    A span has its ``kind``, ``start`` and ``end`` in characters (the end is exclusive) and a
    ``score`` up to 1. Spans of one kind never overlap, those of different kinds may. Null and
    empty texts have none. Repeated rows each return their own; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), span)) for span in personal_spans(text.as_py() or "")]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, score: double>>")
