import pytest
from pyspark.sql import functions as F

from pubsignal.sources import text_folders
from pubsignal.sources.text_folders import read_text_folders, write_text_folders

SCHEMA = "doc_key string, label string, text string"


def read(spark, root, charset):
    return {tuple(r) for r in read_text_folders(spark, root, charset).select("doc_key", "label", "text").collect()}


def test_every_ansi_character_and_line_break_comes_back(spark, tmp_path):
    letters = "".join(bytes([b]).decode("cp1252", "ignore") for b in range(256))
    rows = [("1:1", "travel", letters), ("1:2", "travel", "\r\n a\n\r\n"), ("2:1", "a+b 100% é/ü", ""), ("_x", ".y", None)]
    root = str(tmp_path / "ansi")
    write_text_folders(spark.createDataFrame(rows, SCHEMA).repartition(3), root, "windows-1252")
    assert (tmp_path / "ansi" / "travel" / "1%3A1.txt").read_bytes() == letters.encode("cp1252")
    assert read(spark, root, "windows-1252") == {(k, label, t or "") for k, label, t in rows}


def test_characters_outside_the_charset_become_question_marks(spark, tmp_path):
    root = str(tmp_path / "lacking")
    write_text_folders(spark.createDataFrame([("k", "a", "1 \u0080\u0081☃\U0001F600€ 2")], SCHEMA), root, "windows-1252")
    assert read(spark, root, "windows-1252") == {("k", "a", "1 ????€ 2")}


@pytest.mark.parametrize("charset", ["UTF-8", "utf-16", "koi8-r", "shift_jis"])
def test_other_charsets(spark, tmp_path, charset):
    root = str(tmp_path / "other")
    write_text_folders(spark.createDataFrame([("k", "a", "Привет\r\n")], SCHEMA), root, charset)
    assert read(spark, root, charset) == {("k", "a", "Привет\r\n")}


def test_files_are_dealt_to_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_folders, "TASK_FILES", 3)
    (tmp_path / "a").mkdir()
    for k in range(10):
        (tmp_path / "a" / f"{k}.txt").write_text("x" * k)
    tasks = text_folders.FolderReader(str(tmp_path), "utf-8").partitions()
    assert sorted(len(t.paths) for t in tasks) == [1, 3, 3, 3] and len({p for t in tasks for p in t.paths}) == 10


def test_files_of_other_programs(spark, tmp_path):
    (tmp_path / "news").mkdir()
    (tmp_path / "news" / "50% off+.txt").write_bytes(b"caf\xe9 \x93x\x94 \x81")
    (tmp_path / "news" / "notes.doc").write_bytes(b"other")
    assert read(spark, str(tmp_path), "windows-1252") == {("50% off+", "news", "café “x” �")}


def test_failed_and_repeated_writes_leave_the_corpus_as_it_was(spark, tmp_path):
    root = str(tmp_path / "twice")
    good = spark.createDataFrame([("k", "a", "first")], SCHEMA)
    write_text_folders(good, root)
    with pytest.raises(Exception, match="must not be null"):
        write_text_folders(spark.createDataFrame([("k", "b", "second"), (None, "b", "third")], SCHEMA), root)
    with pytest.raises(Exception, match="already has folders for a"):
        write_text_folders(good.withColumn("text", F.lit("other")), root)
    assert read(spark, root, "UTF-8") == {("k", "a", "first")}
    assert [p.name for p in (tmp_path / "twice").iterdir()] == ["a"]


def test_an_empty_corpus_gives_an_empty_folder(spark, tmp_path):
    root = str(tmp_path / "none")
    write_text_folders(spark.createDataFrame([], SCHEMA), root)
    assert read(spark, root, "UTF-8") == set()
