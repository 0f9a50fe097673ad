import re

import pytest

from pubsignal.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in licenses.NAMES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    at = [k for k, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({p[1] for p in places})))


@pytest.mark.parametrize("expression, value", [
    ("MIT", ({"mit"}, 1.0)), ("GPL-2.0-only OR MIT", ({"gpl", "mit"}, 1.0)),
    ("GPL-2.0+ AND (MIT or Apache-2.0)", ({"gpl", "mit", "apache"}, 0.3)),
    ("MIT AND GPL-3.0-only OR CC-BY-NC-4.0", ({"mit", "gpl", "cc-by-nc"}, 0.3)),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ({"gpl"}, 0.65)), ("Foo-1", ({"foo-1"}, 0.2)),
    ("", None), ("MIT AND", None), ("(MIT", None), ("MIT)", None), ("MIT GPL-2.0", None), ("()", None), ("OR", None),
])
def test_expressions(expression, value):
    assert licenses.evaluate(expression) == (value and (value[0], pytest.approx(value[1])))


def test_long_expressions_behind_tags(spark):
    # Made-up licence lines.
    many = " AND ".join(f"Made-Up-{k}" for k in range(20_000))
    lines = ["MIT AND " * 40 + "CC-BY-NC-4.0 */", "(" + "MIT OR " * 40 + "Apache-2.0) AND GPL-2.0-only -->", many,
             "MIT AND (GPL-2.0-only OR", "MIT OR BSD-3-Clause) AND GPL-2.0-only"]
    frame = spark.createDataFrame([(k, f"SPDX-License-Identifier: {x}") for k, x in enumerate(lines)], "id int, text string")
    rows = {r.doc.id: (r.labels, r.score) for r in licenses.find_licenses(frame).collect()}
    assert rows[0] == ("cc-by-nc,mit", 0.1) and rows[1] == ("apache,gpl,mit", 0.3)
    assert (rows[2][0].count(",") + 1, rows[2][1]) == (20_000, 0.2)
    assert rows[3] == ("mit", 1.0) and rows[4] == ("bsd,mit", 1.0)


def test_phrases_in_odd_texts(spark, texts):
    # Made-up notices, next to each other and cut by punctuation.
    made_up = ["The MIT-License; mit license MIT\nLICENSE", "lesser general public license, Apache License",
               "permit license mit licenses", "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND CC-BY-4.0 */",
               "SPDX-License-Identifier", "général public license \U0001F600 mit license " * 50]
    docs = list(enumerate(texts + made_up))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    rows = {r.doc.doc_id: r for r in licenses.find_licenses(frame).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: expected(t) for i, t in docs}
    tagged = rows[len(texts) + 3]
    assert (tagged.labels, tagged.score) == ("cc-by,gpl,mit", 0.9)


@pytest.mark.parametrize("notice, labels, score", [
    ("BSD 3-Clause License", "bsd", 1.0), ("under the GNU GPL v3.", "gpl", 0.3), ("ISC License", "isc", 1.0),
    ("Creative Commons Zero", "cc0", 1.0), ("Eclipse Public License 2.0", "epl", 0.6), ("The Unlicense", "unlicense", 1.0),
    ("GNU Lesser General Public License", "gpl,lgpl", 0.5), ("GNU Affero General Public License", "agpl,gpl", 0.2),
    ("GNU Lesser General Public License or General Public License", "gpl,lgpl", 0.3),
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc", 0.1), ("CC BY 4.0, CC-BY-SA", "cc-by,cc-by-sa", 0.5),
    ("a licence to print money", "", 0.0),
])
def test_common_notices(spark, notice, labels, score):
    # Made-up lines with the names of common licences.
    row = licenses.find_licenses(spark.createDataFrame([(notice,)], "text string")).first()
    assert (row.labels, row.score) == (labels, score)


def test_licenses_of_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in licenses.document_licenses(spark, sf001).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {d.doc_id: expected(d.text) for d in docs}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in rows.values() if r.n_base)
    assert any("cc-by-nc" in r.labels for r in rows.values())
