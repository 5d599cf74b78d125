"""Personal data in texts against Python's own regular expressions. All addresses and numbers are made up for these tests."""

import hashlib
import random
import re
import time

import pytest

from tributary.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if confirmed(kind, m[0])]


def found(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return [(r.doc_id, [(s.kind, s.start, s.end, s.score) for s in r.spans]) for r in personal_data.find_personal_data(frame).collect()]


def certain(spans):
    return [s[:3] for s in spans if s[0] in PLAIN]


def test_certain_kinds_equal_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a@b.c", "_d@e.f", "x@y", "1.2.3.4", "300.1.2.3", ".5", "0004.1.1.1", "4111111111111111", "4111 1111-1111 1111", " ", "-",
              "+1 (437) 555-0689", "+", "(", "9", "0", "é", "𝄞", "\n", "ab", "@", ".", "%", "5500005555555559", "--"]
    rows = [(n, "".join(rng.choice(pieces) for _ in range(rng.randrange(40)))) for n in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, "x " * 20000 + "a@b.cd " * 3000), (3003, "1.2.3.4"), (3003, "1.2.3.4")]
    got = found(spark, rows)
    assert len(got) == len(rows)
    by_id = dict(rows)
    assert all(certain(spans) == expected(by_id[n]) for n, spans in got)


def test_long_runs_take_linear_time(spark):
    unit = 400_000
    rows = [(n, text) for n, text in enumerate(["a" * unit, "1" * unit, "1 " * unit, "a." * unit, "+1" + "(" * unit, "x@" + "a." * unit, "A1" * unit])]
    began = time.time()
    assert [certain(spans) for _, spans in found(spark, rows)][:6] == [[], [], [], [], [], [("email", 0, 2 * unit + 1)]]
    assert time.time() - began < 60


@pytest.mark.parametrize("text, kind", [
    ("pay to GB82 WEST 1234 5698 7654 32 today", "iban"),
    ("amex card 378282246310005", "short_card"),
    ("call (212) 555-0142 now", "local_phone"),
    ('token = "b44e15e09fd311c3cf3163b66d5a9875"', "secret"),
])
def test_checksums_and_nearby_words_confirm_further_kinds(spark, text, kind):
    assert kind in [s[0] for s in found(spark, [(1, text)])[0][1]]


def test_unconfirmed_spans_are_left_alone(spark):
    texts = ["pay to GB83 WEST 1234 5698 7654 32 today", "part 378282246310005", "size (212) 555-0142", "b44e15e09fd311c3cf3163b66d5a9875"]
    assert [spans for _, spans in found(spark, list(enumerate(texts)))] == [[]] * 4


def test_words_nearby_raise_the_score(spark):
    scores = [spans[0][3] for _, spans in found(spark, [(1, "client host 10.0.0.1"), (2, "version 10.0.0.1")])]
    assert scores == [0.8, 0.5]


def test_all_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data.scan_document_personal_data(spark, folder).collect():
        spans = expected(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_no_documents_and_other_columns(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, spans int, found0 string")
    assert personal_data.find_personal_data(frame).collect() == []
