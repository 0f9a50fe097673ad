"""Find secrets: patterns propose candidates, a character network judges each in its surroundings.

Assignments, access keys and long hexadecimal strings are always reported.
Other strings that could be secrets are reported if a network trained on
labelled findings takes them for one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from copy import deepcopy
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.llm.character_cnn import CharacterNet, encode
from pubsignal.llm.columns import map_texts
from pubsignal.llm.words import Texts
from pubsignal.session import checkpointed, load_table, run_dir

# In the order in which spans with the same start are listed.
RULES = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_VALUE = 6
OTHER = "other"
# Long strings with letters and digits, and for comparison ordinary long words.
_OTHER = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[^\W\d_]{8,}")
# What a text must have for any pattern to match.
_POSSIBLE = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z+/_=-]*[0-9][A-Za-z0-9+/_=-]*"

BEFORE, INSIDE, AFTER = 24, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
# The network reads longer candidates in parts that begin so many characters apart.
STEP = INSIDE // 2
# Parts judged at once.
_PARTS = 4096
# Findings that one task trains on.  Several tasks train side by side and average their weights after each round.
TRAINING_ROWS = 16_384
ROUNDS = 4
# Share of held-out secrets that the threshold must let through.
RECALL = 0.98
# From this probability on a candidate is reported in any case.
LIKELY = 0.5

CANDIDATE = "struct<start:long,rank:int,kind:string,end:long,window:string>"


def _window(text: str, start: int, end: int) -> str:
    """A candidate with the characters around it, LENGTH characters or more."""
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:end].ljust(INSIDE) + text[end:end + AFTER].ljust(AFTER)


def _candidates(text: str) -> list[dict]:
    found = []
    for rank, (kind, rule) in enumerate(RULES.items()):
        found += [(m.start(), rank, kind, m.end()) for m in rule.finditer(text)
                  if kind != "assign" or len(m[2]) >= LEAST_VALUE]
    taken = sorted((s, e) for s, _, _, e in found)
    k = reach = 0
    for m in _OTHER.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            found.append((m.start(), len(RULES), OTHER, m.end()))
    return [dict(start=s, rank=r, kind=k, end=e, window=_window(text, s, e)) for s, r, k, e in sorted(found)]


def find_candidates(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row, all ``candidates`` in order, and the ``ordinary`` window of one of its long words."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()),
                               ("end", pa.int64()), ("window", pa.string())]))

    def measure():
        def compute(texts: Texts):
            data, at = texts.data.tobytes(), texts.starts.tolist()
            strings = [data[a:b].decode() for a, b in zip(at, at[1:])]
            possible = pc.match_substring_regex(pa.array(strings, pa.string()), _POSSIBLE).to_pylist()
            ordinary = [_WORD.search(s, len(s) // 3) for s in strings]
            return [pa.array([_candidates(s) if p else [] for s, p in zip(strings, possible)], kind),
                    pa.array([m and _window(s, *m.span()) for s, m in zip(strings, ordinary)], pa.string())]
        return compute

    return map_texts(docs, measure, f"candidates array<{CANDIDATE}>, ordinary string", keep)


def labelled_findings(found: DataFrame) -> DataFrame:
    """Training rows (window, secret) where no one has labelled any: what the rules are sure of, and ordinary words."""
    sure = found.select(F.explode("candidates").alias("c")).where(F.col("c.rank") < len(RULES))
    return sure.select("c.window", F.lit(True).alias("secret")).union(
        found.where("ordinary is not null").select("ordinary", F.lit(False)))


def _strongest(network: CharacterNet, windows: list[str]) -> np.ndarray:
    """The network's highest answer to any part of each window; the parts overlap and cover all of it."""
    parts = ((k, w[at:at + LENGTH]) for k, w in enumerate(windows)
             for at in (*range(0, len(w) - LENGTH, STEP), max(0, len(w) - LENGTH)))
    highest = np.full(len(windows), -np.inf)
    while some := list(islice(parts, _PARTS)):
        np.maximum.at(highest, [k for k, _ in some], network.logits(encode([p for _, p in some], LENGTH)))
    return highest


class Judge(NamedTuple):
    """A trained network, the scale and offset that calibrate it, and its threshold."""

    network: CharacterNet
    scale: float
    offset: float
    threshold: float

    def probability(self, windows: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * _strongest(self.network, windows) + self.offset)))


def _fit(findings: DataFrame, balance: dict[bool, float]) -> CharacterNet:
    """Train on all (window, secret), in parts that start each round from the average of the last."""
    parts = max(1, math.ceil(findings.count() / TRAINING_ROWS))
    dealt = findings.select(F.pmod(F.xxhash64("window"), F.lit(parts)).alias("part"), F.substring("window", 1, LENGTH).alias("window"), "secret")
    network = CharacterNet()
    for _ in range(ROUNDS if parts > 1 else 1):
        def train(rows: pd.DataFrame) -> pd.DataFrame:
            own = deepcopy(network)
            rows = rows.sort_values(["window", "secret"])
            labels = rows["secret"].to_numpy(np.float32)
            counts = np.where(labels == 1, balance[True], balance[False]).astype(np.float32)
            own.fit(encode(rows["window"].tolist(), LENGTH), labels, counts, epochs=12 if parts == 1 else 1)
            return pd.DataFrame({"place": np.arange(len(own.numbers())), "weight": own.numbers(), "n": len(rows)})

        trained = dealt.groupBy("part").applyInPandas(train, "place int, weight double, n long")
        average = trained.groupBy("place").agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")).orderBy("place")
        network.set_numbers(np.array([r.weight for r in average.collect()]))
    return network


def _answers(findings: DataFrame, network: CharacterNet) -> pd.DataFrame:
    """How many findings (window, secret, n) of either label get which answer, in steps of 0.01."""
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            logit = np.floor(_strongest(network, rows["window"].tolist()).clip(-50, 50) * 100)
            yield pd.DataFrame({"logit": logit.astype(int), "secret": rows["secret"], "n": rows["n"]})

    counted = findings.mapInPandas(answer, "logit int, secret boolean, n long").groupBy("logit", "secret").agg(F.sum("n").alias("n"))
    return pd.DataFrame([tuple(r) for r in counted.orderBy("logit", "secret").collect()], columns=["logit", "secret", "n"])


def train_judge(labelled: DataFrame, recall: float = RECALL) -> Judge | None:
    """Fit on all labelled findings (window, secret); None if one label is missing.

    The network learns from the first LENGTH characters of every different
    window, and both labels weigh the same.  A quarter is held out.  On it, the
    answers are calibrated to probabilities, and the threshold is LIKELY, or
    lower if finding ``recall`` of the secrets takes that.
    """
    held = F.pmod(F.crc32("window"), F.lit(4)) == 0
    findings = checkpointed(labelled.where("window is not null and secret is not null").groupBy("window", "secret").agg(
        F.count("*").alias("n")).withColumn("held", held))
    sizes = {(r.held, r.secret): r["count"] for r in findings.groupBy("held", "secret").count().collect()}
    if len({secret for _, secret in sizes}) < 2:
        return None
    apart = len(sizes) == 4
    fit = findings.where("not held") if apart else findings
    n = {s: sum(c for (h, secret), c in sizes.items() if secret == s and not (apart and h)) for s in (True, False)}
    network = _fit(fit.select("window", "secret"), {s: sum(n.values()) / (2 * n[s]) for s in n})

    answers = _answers(findings.where("held") if apart else findings, network)
    logit, truth = answers["logit"].to_numpy() / 100, answers["secret"].to_numpy(bool)
    share = answers["n"] / answers.groupby("secret")["n"].transform("sum") / 2
    scale, offset = 1.0, 0.0
    for _ in range(200):
        error = (1 / (1 + np.exp(-(scale * logit + offset))) - truth) * share
        # A little pull towards 1 keeps the scale finite when both labels are apart.  A higher answer never means less.
        scale = max(0.01, scale - 0.05 * ((error * logit).sum() + 0.01 * (scale - 1)))
        offset -= 0.05 * error.sum()
    missed = np.cumsum(2 * share[truth])
    lowest = logit[truth][np.searchsorted(missed, 1 - recall, side="right")]
    return Judge(network, float(scale), float(offset), min(LIKELY, float(1 / (1 + np.exp(-(scale * lowest + offset))))))


SPANS = "array<struct<start:long,rank:int,kind:string,end:long,probability:double>>"


def judge_candidates(found: DataFrame, judge: Judge | None) -> DataFrame:
    """Rows of :func:`find_candidates` with their ``spans``: candidates by rule, and others that pass the judge.

    Without a judge all candidates stay, and their probability is null.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()),
                               ("end", pa.int64()), ("probability", pa.float64())]))
    rows = found.select("doc", "candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.column(1).to_pylist()
            windows = [c["window"] for own in candidates for c in own]
            scores = iter(judge.probability(windows).tolist() if judge and windows else [None] * len(windows))
            spans = [[c | {"probability": p} for c, p in zip(own, scores)
                      if c["kind"] != OTHER or p is None or p >= judge.threshold] for own in candidates]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [[{k: v for k, v in c.items() if k != "window"} for c in own] for own in spans], kind)],
                names=["doc", "spans"])

    return rows.mapInArrow(run, rows.select("doc").withColumn("spans", F.lit(None).cast(SPANS)).schema)


def find_secrets(docs: DataFrame, keep: list[str] | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets of every row of ``docs`` (text): ``spans`` in order of start and kind.

    ``labelled`` (window, secret) trains the judge; without it, the findings of
    the rules in ``docs`` do.  Positions count characters, the end excluded.  A
    null text has no secrets.
    """
    path = run_dir(docs.sparkSession, "secrets")
    find_candidates(docs, keep).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    return judge_candidates(found, train_judge(labelled_findings(found) if labelled is None else labelled))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the secrets in it by kind and place, and the highest probability."""
    found = find_secrets(load_table(spark, data_dir, "documents"), keep=["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc.doc_id", *[(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in RULES],
        F.sha2(joined(F.filter("spans", lambda s: s["rank"] < len(RULES))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["probability"])).alias("top_probability"))
