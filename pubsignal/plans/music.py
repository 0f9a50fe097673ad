"""Artist recommendation from play counts: parsing, aliasing, splits,
scoring with fixed or trained factors, and held-out evaluation."""

from __future__ import annotations

import logging
import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsignal.functions.hashing import hash_unit
from pubsignal.operators import aliases as alias_ops
from pubsignal.operators import evaluate, profile, recommend
from pubsignal.session import checkpointed, load_table, run_dir
from pubsignal.sources import lines

log = logging.getLogger(__name__)

SEED = 42


def artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids and names from the raw name file; malformed lines dropped."""
    return lines.parse_artist_names(load_table(spark, data_dir, "artist_file_line"))


ARTIST_NAMES_SQL = r"""
WITH l AS (
  SELECT line_id, line, strpos(line, chr(9)) AS t
  FROM artist_file_line WHERE file = 'artist_data.txt'
), p AS (
  SELECT line_id, substr(line, 1, t - 1) AS raw_id,
         regexp_replace(substr(line, t + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM l WHERE t > 0
)
SELECT line_id, CAST(TRY_CAST(raw_id AS INTEGER) AS BIGINT) AS artist_id, name
FROM p
WHERE regexp_full_match(raw_id, '[+-]?[0-9]+') AND TRY_CAST(raw_id AS INTEGER) IS NOT NULL
"""


def artist_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map from misspelt artist ids to canonical ids (largest target wins)."""
    return lines.parse_artist_aliases(load_table(spark, data_dir, "artist_file_line"))


ARTIST_ALIASES_SQL = """
SELECT CAST(split_part(line, chr(9), 1) AS BIGINT) AS alias_id,
       max(CAST(split_part(line, chr(9), 2) AS BIGINT)) AS canonical_id
FROM artist_file_line
WHERE file = 'artist_alias.txt' AND split_part(line, chr(9), 1) <> ''
GROUP BY 1
"""


def _plays(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "user_artist_play").select("user_id", "artist_id", "play_count")


def canonical_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts with artist ids replaced by their canonical alias target (one
    hop) and the count as a double rating; no row is merged."""
    plays = alias_ops.canonicalize(_plays(spark, data_dir), artist_aliases(spark, data_dir))
    return plays.withColumn("rating", F.col("play_count").cast("double"))


CANONICAL_PLAYS_SQL = f"""
SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.play_count,
       CAST(p.play_count AS DOUBLE) AS rating
FROM user_artist_play p LEFT JOIN ({ARTIST_ALIASES_SQL}) a ON a.alias_id = p.artist_id
"""


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical artist id that occurs in the play log."""
    return canonical_plays(spark, data_dir).select("artist_id").distinct()


ITEM_CATALOGUE_SQL = f"SELECT DISTINCT artist_id FROM ({CANONICAL_PLAYS_SQL}) c"


def most_active_user(plays: DataFrame) -> int:
    """The user with the most play rows, smallest id on ties."""
    row = (plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("user_id")).first())
    return row["user_id"]


def user_history_names(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    """Names of the raw (un-aliased) artists that the given users played."""
    plays = _plays(spark, data_dir)
    if users is None:
        users = [most_active_user(plays)]
    played = plays.where(F.col("user_id").isin(users)).select("user_id", "artist_id").distinct()
    return played.join(artist_names(spark, data_dir), "artist_id").select(
        "user_id", "artist_id", "line_id", "name"
    )


USER_HISTORY_NAMES_SQL = f"""
WITH u AS (
  SELECT user_id FROM user_artist_play GROUP BY user_id
  ORDER BY count(*) DESC, user_id LIMIT 1
), h AS (
  SELECT DISTINCT p.user_id, p.artist_id FROM user_artist_play p JOIN u USING (user_id)
)
SELECT h.user_id, h.artist_id, n.line_id, n.name
FROM h JOIN ({ARTIST_NAMES_SQL}) n ON n.artist_id = h.artist_id
"""


def with_split(df: DataFrame, user_col: str, item_col: str, train_weight: float = 0.9,
               seed: int = SEED) -> DataFrame:
    """Add ``split``: train when h(seed:user:item) < train_weight, else
    validation.  Equal pairs land on the same side under any layout."""
    u = hash_unit(seed, F.col(user_col), F.col(item_col))
    return df.withColumn(
        "split", F.when(u < F.lit(train_weight), "train").otherwise("validation")
    )


def play_split(spark: SparkSession, data_dir: str, train_weight: float = 0.9,
               seed: int = SEED) -> DataFrame:
    """Seeded 90/10 split of canonical plays into training and validation rows."""
    plays = canonical_plays(spark, data_dir).select("user_id", "artist_id", "play_count")
    return with_split(plays, "user_id", "artist_id", train_weight, seed)


def _h_sql(expr: str) -> str:
    return f"(('0x' || substr(md5({expr}), 1, 8))::BIGINT / 4294967296.0)"


PLAY_SPLIT_SQL = f"""
SELECT user_id, artist_id, play_count,
       CASE WHEN {_h_sql("'42:' || user_id || ':' || artist_id")} < 0.9
            THEN 'train' ELSE 'validation' END AS split
FROM ({CANONICAL_PLAYS_SQL}) c
"""


def play_pair_scores_fixed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Score each distinct user-artist pair with fixed stand-in factors."""
    plays = canonical_plays(spark, data_dir).select("user_id", "artist_id")
    return recommend.fixed_scores(plays.distinct(), plays, "user_id", "artist_id", seed=seed)


def _factor_sql(side: str, id_expr: str) -> str:
    return (f"list_transform(range(10), lambda j: "
            f"CAST(floor(8 * {_h_sql(f"'42:{side}:' || {id_expr} || ':' || j")}) AS BIGINT) - 4)")


def fixed_dot_sql(user_side, item_side, u, i) -> str:
    return (f"list_sum(list_transform(range(10), lambda j: "
            f"{_factor_sql(user_side, u)}[j + 1] * {_factor_sql(item_side, i)}[j + 1]))")


PLAY_PAIR_SCORES_FIXED_SQL = f"""
SELECT user_id, artist_id, CAST({fixed_dot_sql('u', 'i', 'user_id', 'artist_id')} AS BIGINT) AS score
FROM (SELECT DISTINCT user_id, artist_id FROM ({CANONICAL_PLAYS_SQL}) c) p
"""


def play_top_k_fixed(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Top-k catalogue artists for every user under fixed stand-in factors,
    already-played artists included, ties to the smaller artist id."""
    plays = canonical_plays(spark, data_dir)
    users = plays.select(F.col("user_id").alias("id")).distinct().withColumn(
        "features", recommend.fixed_factors(F.col("id"), "u", seed))
    items = plays.select(F.col("artist_id").alias("id")).distinct().withColumn(
        "features", recommend.fixed_factors(F.col("id"), "i", seed))
    top = recommend.top_k_by_factors(users, items, k)
    return top.select(
        "user_id", F.col("rank").cast("int").alias("rank"),
        F.col("item_id").alias("artist_id"), F.col("score").cast("bigint").alias("score"),
    )


def negative_samples(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per user, seeded random catalogue artists outside their held-out
    positives, as many as they have distinct positives."""
    return _validation_and_negatives(spark, data_dir, seed)[2]


def _validation_and_negatives(spark, data_dir, seed, *more):
    # The split feeds training, positives and the catalogue: materialise it once,
    # with no columns but ``more`` beyond the pairs and their side.
    split = checkpointed(play_split(spark, data_dir, seed=seed).select("user_id", "artist_id", *more, "split"))
    positives = split.where(F.col("split") == "validation").select("user_id", "artist_id")
    negatives = evaluate.sample_negatives(positives, split, seed, "user_id", "artist_id")
    return split, positives, negatives


def auc_per_user_fixed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per-user AUC of held-out plays against sampled negatives, scored with
    fixed stand-in factors."""
    split, positives, negatives = _validation_and_negatives(spark, data_dir, seed)
    return evaluate.auc_per_user(*[
        recommend.fixed_scores(pairs, split, "user_id", "artist_id", seed=seed) for pairs in (positives, negatives)])


def mean_auc_fixed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Mean per-user AUC of the fixed stand-in scorer on held-out plays."""
    return evaluate.mean_auc(auc_per_user_fixed(spark, data_dir, seed))


def play_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of raw play counts."""
    plays = load_table(spark, data_dir, "user_artist_play")
    s = profile.column_stats(plays, "play_count")
    return s.select(
        "n", "mean", "stddev",
        F.col("min_value").cast("bigint").alias("min_value"),
        F.col("max_value").cast("bigint").alias("max_value"),
    )


PLAY_COUNT_STATS_SQL = """
SELECT count(play_count) AS n, avg(play_count) AS mean, stddev_pop(play_count) AS stddev,
       min(play_count) AS min_value, max(play_count) AS max_value
FROM user_artist_play
"""


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alias id with the final id its chain of aliases reaches."""
    return alias_ops.resolve_chains(artist_aliases(spark, data_dir))


PLAY_MODEL = dict(rank=10, iterations=5, reg=0.01, alpha=1.0)


def fit_play_model(ratings: DataFrame, seed: int = SEED, **overrides) -> ALSModel:
    params = {**PLAY_MODEL, **overrides}
    return recommend.train_implicit(ratings, seed=seed, user_col="user_id",
                                    item_col="artist_id", rating_col="rating", **params)


def play_model(spark: SparkSession, ratings: DataFrame, path: str | None = None, seed: int = SEED) -> ALSModel:
    """The model saved at ``path``, or one trained on ``ratings`` and saved there.

    Without a path, the model goes to a new folder below the shared one, which
    is logged.
    """
    if path is not None and _exists(spark, path):
        return ALSModel.load(path)
    path = path or os.path.join(run_dir(spark, "play_model"), "model")
    fit_play_model(ratings, seed).write().save(path)
    log.info("play model saved to %s", path)
    return ALSModel.load(path)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def train_play_model(spark: SparkSession, data_dir: str, seed: int = SEED,
                     model_path: str | None = None) -> DataFrame:
    """Implicit ALS on all canonical plays; the fitted model is saved to
    ``model_path`` for later use, and its user and artist factors returned."""
    return recommend.model_factors(play_model(spark, canonical_plays(spark, data_dir), model_path, seed))


def _plays_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Plays from text files of ``user artist count`` lines."""
    return lines.read_interactions(spark, path).withColumnRenamed("item_id", "artist_id")


def train_from_files(spark: SparkSession, plays_path: str, model_path: str, seed: int = SEED) -> None:
    """Train a play model on text files of ``user artist count`` and save it to ``model_path``."""
    fit_play_model(_plays_from_files(spark, plays_path), seed).write().save(model_path)


def recommend_to_newcomers(spark: SparkSession, plays_path: str, model_path: str, k: int = 5) -> DataFrame:
    """Top-k artists for listeners whom the saved model has not seen, without training it again.

    ``plays_path`` has their plays as ``user artist count`` lines.  Artists that
    the model doesn't know are ignored; who played no other gets no rows.
    Played artists may be recommended.
    """
    model = ALSModel.load(model_path)
    artists = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    plays = _plays_from_files(spark, plays_path).withColumnRenamed("artist_id", "item_id")
    listeners = recommend.fold_in(artists, plays, reg=PLAY_MODEL["reg"], alpha=PLAY_MODEL["alpha"])
    return recommend.top_k_by_factors(listeners, artists, k).select(
        "user_id", F.col("rank").cast("int"), F.col("item_id").alias("artist_id"), "score")


def named_recommendations(spark: SparkSession, data_dir: str, users: list[int] | None = None,
                          k: int = 5, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """For given users: the artists they played, by name, and the top-k
    artists that a play-count model recommends.

    The model saved at ``model_path`` is used, if there is one; otherwise one is
    trained on all canonical plays.  The report is written to the shared folder
    and served from there."""
    if users is None:
        users = [most_active_user(_plays(spark, data_dir))]
    model = play_model(spark, canonical_plays(spark, data_dir), model_path, seed)
    names = artist_names(spark, data_dir)
    history = user_history_names(spark, data_dir, users).select(
        "user_id", F.lit("history").alias("kind"), F.lit(None).cast("int").alias("rank"),
        "artist_id", "name", F.lit(None).cast("double").alias("score"),
    )
    wanted = spark.createDataFrame([(int(u),) for u in users], "user_id bigint")
    recs = recommend.recommend(model, k, wanted, "user_id", "artist_id")
    rec_rows = recs.join(names.select("artist_id", "name"), "artist_id", "left").select(
        "user_id", F.lit("recommended").alias("kind"), F.col("rank").cast("int"),
        "artist_id", "name", "score",
    )
    path = os.path.join(run_dir(spark, "named_recommendations"), "report")
    history.unionByName(rec_rows).write.parquet(path)
    return spark.read.parquet(path)


def play_model_auc(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out mean per-user AUC of the play-count model trained on the
    training split only."""
    split, positives, negatives = _validation_and_negatives(spark, data_dir, seed, "play_count")
    train = split.where(F.col("split") == "train").withColumn(
        "rating", F.col("play_count").cast("double"))
    model = fit_play_model(train, seed)
    pos = recommend.score_pairs(model, positives, "user_id", "artist_id")
    neg = recommend.score_pairs(model, negatives, "user_id", "artist_id")
    return evaluate.mean_auc(evaluate.auc_per_user(pos, neg))


PLAY_TOP_K_FIXED_SQL = f"""
WITH c AS ({CANONICAL_PLAYS_SQL}),
u AS (SELECT user_id, {_factor_sql('u', 'user_id')} AS f FROM (SELECT DISTINCT user_id FROM c) x),
i AS (SELECT artist_id, {_factor_sql('i', 'artist_id')} AS f FROM (SELECT DISTINCT artist_id FROM c) y),
s AS (SELECT u.user_id, i.artist_id,
             CAST(list_sum(list_transform(range(10), lambda j: u.f[j + 1] * i.f[j + 1])) AS BIGINT) AS score
      FROM u CROSS JOIN i),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, artist_id, score FROM r WHERE rank <= 5
"""


ALIAS_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE a AS ({ARTIST_ALIASES_SQL}),
walk(alias_id, cur, hops, visited) AS (
  SELECT alias_id, canonical_id, 1, [alias_id] FROM a
  UNION ALL
  SELECT w.alias_id, a.canonical_id, w.hops + 1, list_append(w.visited, w.cur)
  FROM walk w JOIN a ON a.alias_id = w.cur
  WHERE NOT list_contains(w.visited, w.cur)
)
SELECT alias_id, cur AS final_id, CAST(hops AS INTEGER) AS hops FROM walk
WHERE cur NOT IN (SELECT alias_id FROM a)
UNION ALL
SELECT alias_id, list_min(visited[list_position(visited, cur):]) AS final_id,
       CAST(NULL AS INTEGER) AS hops
FROM walk WHERE list_contains(visited, cur)
"""


# Brute force over every possible draw i < m of every user: a draw is kept
# when its artist is not a positive, and only the first q kept draws count.
_NEGATIVES_SQL = f"""
WITH s AS ({PLAY_SPLIT_SQL}),
pos AS (SELECT DISTINCT user_id, artist_id FROM s WHERE split = 'validation'),
q AS (SELECT user_id, count(*) AS q FROM pos GROUP BY user_id),
cat AS (SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS idx
        FROM (SELECT DISTINCT artist_id FROM s) c),
m AS (SELECT count(*) AS m FROM cat),
draws AS (
  SELECT q.user_id, q.q, d.i,
         CAST(floor({_h_sql("'42:' || q.user_id || ':' || d.i")} * m.m) AS BIGINT) AS idx
  FROM q CROSS JOIN m, range(m.m) AS d(i)
),
picked AS (
  SELECT d.user_id, d.q, d.i, c.artist_id,
         p.artist_id IS NULL AS ok
  FROM draws d JOIN cat c USING (idx)
  LEFT JOIN pos p ON p.user_id = d.user_id AND p.artist_id = c.artist_id
),
kept AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY i) AS n_ok
  FROM picked
)
SELECT user_id, CAST(i AS INTEGER) AS draw, artist_id FROM kept WHERE ok AND n_ok <= q
"""

NEGATIVE_SAMPLES_SQL = _NEGATIVES_SQL

AUC_PER_USER_FIXED_SQL = f"""
WITH s AS ({PLAY_SPLIT_SQL}),
pos AS (SELECT user_id, {fixed_dot_sql('u', 'i', 'user_id', 'artist_id')} AS score
        FROM s WHERE split = 'validation'),
neg AS (SELECT user_id, {fixed_dot_sql('u', 'i', 'user_id', 'artist_id')} AS score
        FROM ({_NEGATIVES_SQL}) n),
np AS (SELECT user_id, count(*) AS n_pos FROM pos GROUP BY user_id),
nn AS (SELECT user_id, count(*) AS n_neg FROM neg GROUP BY user_id),
wins AS (SELECT p.user_id, count(*) FILTER (WHERE p.score > n.score) AS w
         FROM pos p JOIN neg n USING (user_id) GROUP BY p.user_id)
SELECT user_id, n_pos, n_neg, w * 1.0 / (n_pos * n_neg) AS auc
FROM np JOIN nn USING (user_id) JOIN wins USING (user_id)
"""

MEAN_AUC_FIXED_SQL = f"""
SELECT count(*) AS n_users, avg(auc) AS mean_auc FROM ({AUC_PER_USER_FIXED_SQL}) a
"""
