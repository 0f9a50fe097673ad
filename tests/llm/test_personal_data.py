import hashlib
import re

from pyspark.sql import functions as F

from pubsignal.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if confirmed(name, m[0])]
    return ",".join(s[2] for s in sorted(spans))


# Addresses, numbers and names made up for the test.
MADE_UP = [
    "a@b.co_x@y.zz and a..b@c-d.e.f. or @x.yy, %@1.2", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 1.2.3",
    "\U0001F600 é 4111 1111 1111 1111, 4111-1111-1111-1112; 4111  1111", "+1 (017) 555-7713. +49-30 12345678 ) +1+2 3456789",
    "7" * 30_000 + " " + "12 " * 5_000, "x" * 20_000 + "@", "mail a@b.cc " * 400, "+1" + " " * 9000,
    "00000000000000 1-2-3-4-5-6-7-8-9-0-1-2-3", "a@b.c\nd@e.f",
]


def test_spans_equal_plain_patterns(spark, texts):
    docs = list(enumerate(texts + MADE_UP))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = frame.select("doc_id", personal_data.personal_data_spans(frame.text).alias("s"))
    got = rows.select("doc_id", personal_data.joined_spans(rows.s).alias("s")).collect()
    assert {r.doc_id: r.s for r in got} == {i: expected(t) for i, t in docs}


def test_checksums_and_context_add_spans(spark):
    # Account and insurance numbers made up for the test.
    rows = [("IBAN GB82 WEST 1234 5698 7654 32.", "iban:5:32"), ("GB82WEST12345698765431", ""),
            ("her social security number 123-45-6789", "ssn:27:38"), ("part 123-45-6789", ""),
            ("BE68 5390 0754 7034 BIC GEBABEBB", "iban:0:19"), ("ES91 2100 0418 4502 0005 1332 BIC X", "iban:0:29"),
            ("BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32", "iban:0:19,iban:20:47")]
    frame = spark.createDataFrame(rows, "text string, want string")
    got = frame.select("want", personal_data.joined_spans(personal_data.personal_data_spans(frame.text))).collect()
    assert all(want == found for want, found in got), got


def test_personal_data_of_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    frame = personal_data.document_personal_data(spark, sf001)
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == len(docs)
    for d in docs:
        want = expected(d.text)
        assert rows[d.doc_id].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [rows[d.doc_id][f"n_{k}"] for k in PATTERNS] == [want.count(f"{k}:") for k in PATTERNS]
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_many_spans_in_one_text(spark):
    """Positions go on over the blocks in which long lists are put together."""
    text = " ".join(f"é{k} a{k}@b.org" for k in range(1500))  # addresses made up for the test
    found = spark.createDataFrame([(text,)], "text string").select(personal_data.personal_data_spans(F.col("text")).alias("s")).first().s
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"a[0-9]+@b\.org", text)]
