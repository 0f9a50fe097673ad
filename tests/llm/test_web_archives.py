"""Archives: exact round trips, with pages made up so that they contain records themselves."""

import base64
import glob
import hashlib
import re

import pytest

from pubsignal.llm.web_archives import BEGIN, read_archives, read_pages, write_archives

FAKE = f"{BEGIN}WARC-Type: response\r\nWARC-Record-ID: <tag:fake>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
SCHEMA = "page_id long, url string, html string, headers string"


@pytest.fixture(params=["16m", "300b"])
def split_size(spark, request):
    """Archives read in one piece, and cut into tiny ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _expected(rows):
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    found = []
    for page_id, url, html, _ in rows:
        first = largest[html or ""]
        stored = first in (-1, page_id)
        found.append((page_id, url, len((html or "").encode()), _digest(html), "response" if stored else "revisit",
                      None if stored else first, (html or "").encode() if stored else None))
    return sorted(found, key=repr)


def test_pages_come_back(spark, texts, tmp_path, split_size):
    odd = [BEGIN, BEGIN * 3, FAKE, "x" + FAKE * 2 + "y", f"a{BEGIN}b", FAKE[:-20], "\r\n\r\n", FAKE + FAKE[:40], BEGIN[:-1], "WWARC/1.1\r\n"]
    html = [t for t in texts if len(t or "") < 2000] + odd
    rows = [(i, f"http://example.org/{i} b", h, "x") for i, h in enumerate(html * 2 + html[:7])]
    rows += [(None, None, "alone", None), (None, None, "alone", None), (None, "u", BEGIN, None), (999, None, "twice", ""), (999, None, "twice", "")]
    folder = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    found = read_pages(spark, folder).select(
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    rows = [(i, u and u.replace(" ", "%20"), h, x) for i, u, h, x in rows]
    assert sorted([tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found], key=repr) == _expected(rows)


def test_files_are_valid_archives(spark, texts, tmp_path):
    """Read record by record from the start, as other tools do."""
    folder = str(tmp_path / "warc")
    write_archives(spark.createDataFrame([(i, "http://a", t, "") for i, t in enumerate([*texts, FAKE])], SCHEMA).repartition(2), folder)
    found = []
    for name in glob.glob(f"{folder}/part-*"):
        with open(name, "rb") as f:
            while line := f.readline():
                assert line.decode() == BEGIN
                headers = {}
                while (line := f.readline()) != b"\r\n":
                    key, _, value = line.decode().rstrip("\r\n").partition(": ")
                    headers[key] = value
                found.append(f.read(int(headers["Content-Length"])))
                assert f.read(4) == b"\r\n\r\n" and re.fullmatch(r"<tag:\S+>", headers["WARC-Record-ID"])
    assert len(found) == len(texts) + 1
    assert sorted(found) == sorted(bytes(r.block) for r in read_archives(spark, folder).collect())


def test_without_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).count() == 0
