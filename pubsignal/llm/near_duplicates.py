"""Join documents whose sets of word n-grams are alike, and keep one of each group.

Every set is ordered by how rare its n-grams are.  Two sets can only be alike
if they share an n-gram in the first part of that order, so only those parts
are brought together:

* prefix filter: only the rarest n-grams of a set are sent to be matched;
* length and positional filters: the set sizes, and what follows the shared
  n-gram in either order, must leave room for enough others in common;
* count filter: the first part of the order is made so much longer that alike
  sets share several of its n-grams, the more the longer they are;
* suffix filter: bitmaps with the parity of n-grams per slot bound from below
  how many n-grams the sets don't share;
* the pairs left are compared in full, each once.

Large groups of near copies don't expand into all their pairs.  First every
document is compared with the one that it shares most rare n-grams with, which
forms groups; then only pairs across different groups are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pubsignal.llm.columns import map_texts
from pubsignal.llm.words import NOT_SPACE, Spans, Texts, mix, ngram_starts, ngrams, slices
from pubsignal.operators.components import connected_components
from pubsignal.session import load_table, run_dir

WORDS = 5
# Two sets are alike if 100 * (size of intersection) >= PERCENT * (size of union).
PERCENT = 75
# Document frequencies are counted in this many slots, a table of fixed size.
SLOT_BITS = 18
PARITY_WORDS = 8
# Alike sets of n n-grams share one more of their rare ones for every so many.
_SHARE = 64
# Documents to compare are marked in a bitmap of so many slots (8 MB), a prime.
_ID_SLOTS = 67_108_859
_PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]


def distinct_ngrams(texts: Texts, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each document, and where each document's begin.

    Words are lower-cased (A-Z) runs of anything but ASCII white space.  A
    document with fewer than ``size`` words has one n-gram, all its words.
    """
    words = Spans(texts, NOT_SPACE)
    hashes, count = words.hashes(lower=True), words.counts()
    at = ngram_starts(words.first, size)
    grams = [ngrams(hashes, size)[at]]
    documents = [np.searchsorted(words.first, at, "right") - 1]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            grams.append(ngrams(hashes, n)[words.first[short]])
            documents.append(short)
    gram, document = np.concatenate(grams), np.concatenate(documents)
    order = np.lexsort((gram, document))
    gram, document = gram[order], document[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (document[1:] != document[:-1])
    return gram[new], np.searchsorted(document[new], np.arange(len(texts) + 1))


def _set_hashes(gram: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per document, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def ngram_sets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its set's size, a hash of it, and its parity bitmap.

    Rows have their doc_id, or with ``keep`` these columns in the struct ``doc``.
    """

    def measure():
        def compute(texts: Texts):
            gram, first = distinct_ngrams(texts)
            n = np.diff(first)
            document = np.repeat(np.arange(len(n)), n)
            slot = document * 64 * PARITY_WORDS + (gram % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
            odd = (np.bincount(slot, minlength=64 * PARITY_WORDS * len(n)) & 1).astype(np.uint8)
            parity = np.packbits(odd).view(np.int64).reshape(len(n), PARITY_WORDS)
            return [pa.array(n, pa.int64()), pa.array(_set_hashes(gram, first)),
                    *[pa.array(np.ascontiguousarray(parity[:, k])) for k in range(PARITY_WORDS)]]
        return compute

    schema = ", ".join(["n_shingles long", "set_hash long", *(f"{p} long" for p in _PARITY)])
    return map_texts(docs, measure, schema, keep or ["doc_id"]).select(
        "doc" if keep else "doc.doc_id", "n_shingles", "set_hash", *_PARITY)


def slot_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents have an n-gram in each slot; the order of rarity is made from this."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, texts in slices(batch, batch.column(0)):
                total += np.bincount(distinct_ngrams(texts)[0] >> np.uint64(64 - SLOT_BITS), minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array(total[slot])], names=["slot", "n"])

    # At most one row per slot reaches the driver.
    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << SLOT_BITS, np.int64)
    frequency[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return frequency


def rare_ngrams(docs: DataFrame, frequency: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """The prefix of every set: (gram, set, n, place), with places from 0 in order of rarity.

    A set that several documents have can come several times.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, batch.column(0)):
                gram, first = distinct_ngrams(texts)
                n = np.diff(first)
                own = _set_hashes(gram, first)
                once = np.zeros(len(n), bool)
                once[np.unique(own, return_index=True)[1]] = True
                document = np.repeat(np.arange(len(n)), n)
                gram = gram[np.lexsort((gram, shared.value[gram >> np.uint64(64 - SLOT_BITS)], document))]
                place = np.arange(len(gram)) - first[:-1][document]
                keep = once[document] & (place <= n[document] - -(-percent * n[document] // 100) + n[document] // _SHARE)
                document = document[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[keep].view(np.int64)), pa.array(own[document]),
                     pa.array(n[document], pa.int32()), pa.array(place[keep], pa.int32())],
                    names=["gram", "set", "n", "place"])

    return docs.select("text").mapInArrow(prefixes, "gram long, set long, n int, place int")


def shared_ngrams(rare: DataFrame) -> DataFrame:
    """Rare n-grams of two or more sets: each with its first set, the hub, and one other.

    The hub is the set in which the fewest n-grams are rarer.  Rows are read in
    order, so nothing of a group is held but its hub and its last row.
    """
    columns = ["gram", "set", "n", "place"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, last = (0, 0, 0), None
        for batch in batches:
            rows = np.array([c.to_numpy().astype(np.int64) for c in batch.columns])
            before = np.concatenate([rows[:, :1] if last is None else last, rows], axis=1)[:, :-1]
            begins, again = rows[0] != before[0], (rows[:2] == before[:2]).all(axis=0)
            if last is None and rows.shape[1]:
                begins[0], again[0] = True, False
            if rows.shape[1]:
                last = rows[:, -1:]
            rows, begins = rows[:, ~again], begins[~again]
            # The row of each row's hub; the last batch's hub stands before the first row.
            at = np.maximum.accumulate(np.where(begins, np.arange(1, len(begins) + 1), 0))
            hubs = np.concatenate([np.array(hub)[:, None], rows[1:]], axis=1)[:, at]
            if len(begins):
                hub = tuple(hubs[:, -1])
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[~begins]).cast(t) for c, t in zip([*rows, *hubs], kinds)],
                names=[*columns, "hub", "hub_n", "hub_place"])

    ordered = rare.repartition("gram").sortWithinPartitions("gram", "place", "set")
    return ordered.mapInArrow(pair, "gram long, set long, n int, place int, hub long, hub_n int, hub_place int")


def least_overlap(n: Column, m: Column, percent: int = PERCENT) -> Column:
    """The least number of common n-grams of two sets that are alike."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _fits_in_length(n: Column, m: Column, percent: int) -> Column:
    """Length filter."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _most_uncounted(n: Column, m: Column) -> Column:
    """Two sets that are alike share more of their rare n-grams than this."""
    return F.floor(F.least(n, m) / _SHARE)


def _early_enough(place_a: Column, place_b: Column, n: Column, m: Column, percent: int) -> Column:
    """Positional filter for every n-gram shared, not only the first.

    The k-th n-gram that two alike sets share has all but k - 1 of those in
    common from its place on.  So this holds for as many of them as the count
    filter asks for, and later ones needn't be counted.
    """
    return F.least(n - place_a, m - place_b) >= least_overlap(n, m, percent) - _most_uncounted(n, m)


def _may_be_alike(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (a, b) that can be alike, from rows for the rare n-grams that they share.

    A row stands for so many ``grams``, and has the sizes n_a and n_b and the
    places of the first of these n-grams, place_a and place_b.  Adds ``count``,
    that of all n-grams.  This is the count filter, and the positional filter at
    the first n-gram shared.
    """
    pairs = shared.groupBy("a", "b", "n_a", "n_b").agg(
        F.sum("grams").alias("count"), F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b"))
    return pairs.where((F.col("count") > _most_uncounted(F.col("n_a"), F.col("n_b"))) & (
        F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
        >= least_overlap(F.col("n_a"), F.col("n_b"), percent)))


def _parity_fits(p: Column, q: Column, n: Column, m: Column, percent: int) -> Column:
    """Suffix filter: every slot whose parity differs stands for an n-gram that the sets don't share."""
    apart = sum((F.bit_count(p[k].bitwiseXOR(q[k])) for k in range(PARITY_WORDS)), F.lit(0))
    return apart <= n + m - 2 * least_overlap(n, m, percent)


def _suffix_filter(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (a, b) whose parity bitmaps differ in no more slots than n-grams they may not share.

    Adds a document of either set.
    """
    side = {s: sets.select(F.col("set").alias(s), F.col("doc_id").alias(f"doc_{s}"), F.col("n").alias(f"n_{s}"),
                           F.col("parity").alias(f"p_{s}")) for s in "ab"}
    both = pairs.join(side["a"], "a").join(side["b"], "b")
    fits = _parity_fits(F.col("p_a"), F.col("p_b"), F.col("n_a"), F.col("n_b"), percent)
    return both.where(fits).select("a", "b", "doc_a", "doc_b")


def _likely_members(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the slots of all ``ids``, and so those of few others."""
    slot = F.pmod("doc_id", F.lit(_ID_SLOTS)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    parts = np.zeros((_ID_SLOTS // (8 * 4096) + 1, 4096), np.uint8)
    for part, own in bits.toLocalIterator():
        parts[part - 1] = np.frombuffer(own, np.uint8)
    return parts.reshape(-1)


def verify(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of sets, given with a document of each (doc_a, doc_b), that are alike as a whole.

    Texts stay where they are: only the sets of documents that are probably in
    a pair are made, and the joins drop the others.
    """
    likely = docs.sparkSession.sparkContext.broadcast(
        _likely_members(pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.mod(batch.column(0).to_numpy(), _ID_SLOTS)
            batch = batch.filter(pa.array((likely.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for rows, texts in slices(batch, batch.column(1)):
                gram, first = distinct_ngrams(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(gram.view(np.int64)))],
                    names=["doc_id", "grams"])

    stored = _store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, grams array<long>"), "sets")
    for side in "ab":
        pairs = pairs.join(stored.select(F.col("doc_id").alias(f"doc_{side}"), F.col("grams").alias(f"grams_{side}")), f"doc_{side}")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    return pairs.where(100 * common >= percent * union).select("a", "b")


def _store(rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def pairs_across_groups(members: DataFrame, parity: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of sets (a, b) of different groups that share rare n-grams, as :func:`_may_be_alike` takes them.

    ``members`` has the sets of every n-gram: (gram, set, n, place, group).
    Copied passages have many n-grams that just the same sets have.  These are
    matched as one, so a pair gets a row for each such bundle, not for each n-gram.
    """
    # Should two bundles get the same hash, some pairs are compared in vain and none is lost.
    bundles = members.groupBy("gram").agg(F.bit_xor(F.xxhash64("set")).alias("bundle"))
    bundled = members.join(bundles, "gram").groupBy("bundle", "set", "n", "group").agg(
        F.min("place").alias("place"), F.count("*").alias("grams")).join(parity, "set")
    a, b = bundled.alias("a"), bundled.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    return a.join(b, (F.col("a.bundle") == F.col("b.bundle")) & (F.col("a.group") != F.col("b.group")) & (
        F.col("a.set") > F.col("b.set")) & _fits_in_length(n, m, percent) & _early_enough(
        F.col("a.place"), F.col("b.place"), n, m, percent) & _parity_fits(
        F.col("a.parity"), F.col("b.parity"), n, m, percent)).select(
        *[F.col(f"{side}.{c}").alias(name) for side in "ab" for c, name in (
            ("set", side), ("n", f"n_{side}"), ("place", f"place_{side}"))],
        F.least("a.grams", "b.grams").alias("grams"))


def alike_sets(docs: DataFrame, each: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of sets of ``docs`` that are alike, enough of them to connect all that are.

    ``each`` has the stored :func:`ngram_sets` of ``docs``.
    """
    known = docs.where("doc_id is not null")
    full = each.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one from here on.
    sets = _store(full.groupBy(F.col("set_hash").alias("set")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.array(*[F.first(p) for p in _PARITY]).alias("parity")), "sets")
    shared = _store(shared_ngrams(rare_ngrams(known, slot_frequencies(known), percent)), "shared")

    # Each set with the hub that it shares most rare n-grams with.
    close = _may_be_alike(shared.where(_fits_in_length(F.col("n"), F.col("hub_n"), percent)).select(
        F.col("set").alias("a"), F.col("hub").alias("b"), F.col("n").alias("n_a"), F.col("hub_n").alias("n_b"),
        F.col("place").alias("place_a"), F.col("hub_place").alias("place_b"), F.lit(1).alias("grams")), percent)
    nearest = close.groupBy(F.col("a").alias("set")).agg(F.max_by("b", F.struct("count", "b")).alias("hub"))
    tried = _store(_suffix_filter(nearest.select(F.greatest("set", "hub").alias("a"), F.least("set", "hub").alias("b"))
                                  .distinct(), sets, percent), "pairs")
    links = _store(verify(tried, known, percent), "links")

    # What is left: sets of different groups that share a rare n-gram.
    groups = connected_components(links)
    for member in ("set", "hub"):
        own = groups.select(F.col("id").alias(member), F.col("component").alias(f"{member}_group"))
        shared = shared.join(own, member, "left").withColumn(f"{member}_group", F.coalesce(f"{member}_group", member))
    shared = _store(shared, "grouped")
    mixed = shared.join(shared.where("set_group <> hub_group").select("gram").distinct(), "gram", "left_semi")
    either = F.array(F.struct("set", "n", "place", F.col("set_group").alias("group")), F.struct(
        F.col("hub").alias("set"), F.col("hub_n").alias("n"), F.col("hub_place").alias("place"), F.col("hub_group").alias("group")))
    members = mixed.select("gram", F.explode(either).alias("m")).select("gram", "m.*").distinct()
    across = pairs_across_groups(members, sets.select("set", "parity"), percent)
    pairs = _may_be_alike(across, percent).select("a", "b").join(tried, ["a", "b"], "left_anti")
    return links.union(verify(_store(_suffix_filter(pairs, sets, percent), "pairs"), known, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets are alike; the component is the smallest
    id that links lead to.  Ids are whole numbers.  A null text, or one without
    words, has an empty set and is linked with nothing.  Rows that share an id
    count as one document; rows without an id are linked with nothing and have
    no component.
    """
    each = _store(ngram_sets(docs), "documents")
    same_id = each.where("n_shingles > 0 and doc_id is not null").select(
        "set_hash", F.min("set_hash").over(W.partitionBy("doc_id")).alias("b")).where("set_hash <> b")
    found = connected_components(alike_sets(docs, each, percent).union(same_id))
    grouped = each.join(found, F.col("set_hash") == F.col("id"), "left").withColumn(
        "group", F.coalesce("component", "set_hash"))
    first = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) without near copies of a smaller doc_id.

    Unlike texts that share an id are documents of their own and both stay.  Of
    rows with the same id and the same set, the one with the first text stays,
    and of equal texts one by a hash of the other columns.  Rows without an id
    all stay, and so do texts without words under ids of their own.
    """
    each = _store(ngram_sets(docs), "documents")
    found = connected_components(alike_sets(docs, each, percent))
    sets = each.where("doc_id is not null").select("doc_id", "set_hash", "n_shingles")
    grouped = sets.join(found, F.col("set_hash") == F.col("id"), "left").withColumn("group", F.coalesce("component", "set_hash"))
    first = grouped.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "set_hash")).alias("first"))
    own = F.struct("doc_id", "set_hash")
    copies = _store(grouped.join(first, "group").where(own != F.col("first")).select("doc_id", "set_hash"), "copies")

    # Only rows that share their id have to be told apart by more than that; texts of the others stay in place.
    repeated = _store(sets.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    single = docs.join(copies.select("doc_id").union(repeated).distinct(), "doc_id", "left_anti")
    again = ngram_sets(docs.join(repeated, "doc_id", "left_semi").select(docs.columns), docs.columns)
    order = W.partitionBy("doc.doc_id", "set_hash").orderBy("doc.text", F.xxhash64("doc"))
    again = (again.withColumn("doc_id", F.col("doc.doc_id")).join(copies, ["doc_id", "set_hash"], "left_anti")
             .withColumn("_place", F.row_number().over(order)).where("_place = 1"))
    return single.select(docs.columns).union(again.select(*[F.col("doc")[c].alias(c) for c in docs.columns]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near duplicates that it belongs to."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))
