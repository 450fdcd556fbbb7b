import hashlib
import random
import re

from eventmarts.llm import personal_data, queries
from tests.llm.rows import ODD_TEXTS, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plainly(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if confirmed(kind, m.group())]


def test_plain_kinds_equal_their_simple_patterns():
    rng = random.Random(6)
    pieces = ["a@b.c", "@", ".", "-", " ", "+", "1", "25", "256", "4111 1111 1111 1111", "é", "(", "x", "0.0.0.0", "%", "+49 30", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        got = [s[:3] for s in personal_data.personal_spans(text) if s[0] in personal_data.PLAIN_KINDS]
        assert got == plainly(text), text


def test_checksums_and_context_decide(spark):
    # Numbers made up for the test, with right or wrong check digits.
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789",
        "tel (030) 1234-5678", "sum (030) 1234-5678", "é x@y.org", "4111-1111-1111-1112",
    ]
    rows = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [
        [("iban", 5, 32)], [], [("national_id", 4, 15)], [], [("local_phone", 4, 19)], [], [("email", 2, 9)], []]
    assert rows[0].spans[0].score > 0.9


def test_odd_rows_and_very_long_runs(spark):
    texts = ODD_TEXTS + ["7" * 300_000, "a." * 200_000, "@a" * 100_000, "1." * 200_000, "+1" + " " * 300_000]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert sum(len(r.spans) for r in rows) == 50_000
    assert personal_data.find_personal_data(documents(spark, texts).limit(0)).collect() == []


def test_report_lists_the_places_of_all_kinds(spark, tmp_path):
    # Addresses and numbers made up for the test.
    documents(spark, ["mail a@b.org or +49 30 1234567, then c@d.org, GB82 WEST 1234 5698 7654 32", None]).write.parquet(
        f"{tmp_path}/documents.parquet")
    first, second = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    plain = "email:5:12,email:37:44,phone:16:30"
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 0, 0, 1)
    assert first.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert first.spans == plain + ",iban:46:73"
    assert (second.n_email, second.base_sha256, second.spans) == (0, hashlib.sha256(b"").hexdigest(), "")
