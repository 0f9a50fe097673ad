import pytest
from pyspark.sql import functions as F

from pubsignal.operators import frames
from pubsignal.sources import lines


def test_drop_headers_and_missing(spark):
    df = spark.createDataFrame([('"id_1","x"',), ("1,?",), ("header",), ("3,?",)], "value string")
    assert frames.drop_headers(df, "id_1").count() == 3
    assert frames.drop_headers(df, "header", exact=True).count() == 3
    nums = spark.createDataFrame([("1", "?"), ("3", "?"), ("?", "?")], "a string, b string")
    out = frames.normalize_missing(nums, ["a", "b"])
    assert [r.a for r in out.collect()] == [1.0, 3.0, None]
    assert frames.normalize_missing(nums, ["a"], drop=True).count() == 2
    with pytest.raises(Exception):
        frames.normalize_missing(spark.createDataFrame([("x",)], "a string"), ["a"]).collect()


def test_corpus_helpers(spark):
    df = spark.createDataFrame([(1, "a b", "c"), (2, None, "d")], "id int, t1 string, t2 string")
    assert [r.text for r in frames.to_corpus(df, "id", ["t1", "t2"]).orderBy("doc_id").collect()] == ["a b c", "d"]
    labelled = frames.attach_label(df, "shopping")
    ids, rest = frames.split_label(labelled, "id", "label")
    assert ids.columns == ["id", "label"] and "label" not in rest.columns
    a = spark.createDataFrame([(1, 2)], "doc int, t_x int")
    b = spark.createDataFrame([(2, 5)], "doc int, t_y int")
    st = {r.doc: (r.t_x, r.t_y) for r in frames.stack_frames([a, b]).collect()}
    assert st == {1: (2, 0), 2: (0, 5)}
    rest = frames.holdout_rest(spark.range(10), spark.range(7), ["id"])
    assert sorted(r.id for r in rest.collect()) == [7, 8, 9]
    assert {(r.v, r.n) for r in frames.count_by_value(
        spark.createDataFrame([(True,), (False,), (True,)], "v boolean"), "v").collect()} == {(True, 2), (False, 1)}


def test_file_readers(spark, tmp_path):
    p = tmp_path / "names.txt"
    p.write_text("1\t A \nx\tB\n3\n7\t\n", encoding="utf-8")
    assert {(r.artist_id, r.name) for r in lines.read_item_names(spark, str(p)).collect()} == {(1, "A"), (7, "")}
    a = tmp_path / "alias.txt"
    a.write_text("1\t2\n\t9\n1\t5\n", encoding="utf-8")
    assert {tuple(r) for r in lines.read_aliases(spark, str(a)).collect()} == {(1, 5)}
    k = tmp_path / "link.csv"
    k.write_text('"id_1","id_2","a","b","c","d","e","f","g","h","i","is_match"\n'
                 "1,2,1,?,0,?,1,0,0,0,1,TRUE\n3,4,0.5,?,1,?,0,0,0,0,1,FALSE\n", encoding="utf-8")
    recs = lines.read_linkage(spark, str(k)).orderBy("id_1").collect()
    assert [(r.id_1, r.cmp_fname_c1, r.cmp_fname_c2, r.is_match) for r in recs] == [
        (1, 1.0, None, True), (3, 0.5, None, False)]
    t = tmp_path / "plays.txt"
    t.write_text("1 10 3\n2 11 1\n", encoding="utf-8")
    assert lines.read_interactions(spark, str(t)).agg(F.sum("rating")).first()[0] == 4.0
    bad = tmp_path / "bad.txt"
    bad.write_text("1 x 3\n", encoding="utf-8")
    with pytest.raises(Exception):
        lines.read_interactions(spark, str(bad)).collect()
    s = tmp_path / "sites.csv"
    s.write_text("5,6,12.5\n", encoding="utf-8")
    assert lines.read_site_ratings(spark, str(s)).first().rating == 12.5
