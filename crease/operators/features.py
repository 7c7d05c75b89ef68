"""Training rows, code books, feature encoding and the stratified hold-out.

The code books are the only model state; they are distinct values coded in
binary sort order.  The split is exact (per-class quotas by largest remainder)
yet never ranks a whole class in one task: rows are spread over hash buckets,
whole buckets below each quota's boundary go to the hold-out, and only the one
boundary bucket per class is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease import cricket as C
from crease.operators.ids import dense_ids
from crease.session import checkpoint_dir

TEAM, VENUE, DECISION = "team", "venue", "toss_decision"

# Code book domains and the columns each one encodes.
DOMAIN_COLUMNS = {
    TEAM: ("team1", "team2", "toss_winner", "winner"),
    VENUE: ("venue",),
    DECISION: ("toss_decision",),
}

# Output code columns of the encoded rows, in feature order, then the label.
CODE_COLUMNS = {
    "team1": ("team1_code", TEAM),
    "team2": ("team2_code", TEAM),
    "venue": ("venue_code", VENUE),
    "toss_winner": ("toss_winner_code", TEAM),
    "toss_decision": ("toss_decision_code", DECISION),
}
FEATURE_CODES = [CODE_COLUMNS[c][0] for c in C.FEATURE_COLUMNS]
SPLIT_SEED = 42
TEST_SHARE = (1, 5)  # one row in five is held out


def training_rows(linked: DataFrame) -> DataFrame:
    """Linked sheets (with or without an id) that decided a winner and have all
    five features; repeats are kept."""
    complete = F.col("winner") != C.NO_RESULT
    for c in C.FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return linked.filter(complete).select(*C.FEATURE_COLUMNS, C.LABEL_COLUMN)


def fit_vocabularies(rows: DataFrame) -> DataFrame:
    """(domain, value, code): each domain's distinct values coded 0..n-1 in
    binary order.  One team code book serves both teams, the toss winner and
    the label.  Values are numbered over range partitions, so no task holds a
    whole domain."""
    values = F.explode(F.array(*[
        F.struct(F.lit(d).alias("domain"), F.col(c).alias("value"))
        for d, cols in DOMAIN_COLUMNS.items() for c in cols]))
    distinct = rows.select(values.alias("_v")).select("_v.domain", "_v.value").distinct()
    numbered = dense_ids(distinct, ["domain", "value"], "_rank")
    first = numbered.groupBy("domain").agg(F.min("_rank").alias("_first"))  # one row per domain
    return numbered.join(F.broadcast(first), "domain").select(
        "domain", "value", (F.col("_rank") - F.col("_first")).cast("int").alias("code"))


def with_codes(rows: DataFrame, codebooks: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with the code of each column in ``columns``, given as column ->
    (code column, domain).  A value outside the code books gets null."""
    out = rows
    for column, (name, domain) in columns.items():
        book = codebooks.filter(F.col("domain") == domain).select(F.col("value").alias("_value"), F.col("code").alias(name))
        out = out.join(book, F.col(column) == F.col("_value"), "left").drop("_value")
    return out


def encode_features(rows: DataFrame, codebooks: DataFrame) -> DataFrame:
    """Training rows with five integer feature codes and the integer label."""
    coded = with_codes(rows.select(*C.FEATURE_COLUMNS, C.LABEL_COLUMN), codebooks,
                       CODE_COLUMNS | {C.LABEL_COLUMN: ("label", TEAM)})
    return coded.select(*C.FEATURE_COLUMNS, C.LABEL_COLUMN, *FEATURE_CODES, "label")


class SplitError(ValueError):
    """The rows cannot be split with every class represented on both sides."""


def split_quotas(class_sizes: dict[str, int]) -> dict[str, int]:
    """Hold-out size per class: T = ceil(n / 5) places, floor shares first, the
    rest one each to the largest remainders (ties to the smaller class name
    in binary order)."""
    n = sum(class_sizes.values())
    num, den = TEST_SHARE
    total = -(-n * num // den)
    small = sorted(c for c, k in class_sizes.items() if k < 2)
    if small:
        raise SplitError(f"classes with fewer than 2 rows: {small[:5]}")
    if total < len(class_sizes):
        raise SplitError(f"hold-out of {total} rows is smaller than the {len(class_sizes)} classes")
    quota = {c: total * k // n for c, k in class_sizes.items()}
    left = total - sum(quota.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-(total * class_sizes[c] % n), c.encode("utf-8")))
    for c in by_remainder[:left]:
        quota[c] += 1
    return quota


def stratified_split(encoded: DataFrame, seed: int = SPLIT_SEED, bucket_bits: int = 10) -> DataFrame:
    """``encoded`` with a ``split`` column ('train' or 'test'): an exact
    per-winner hold-out whose rows are chosen by a seeded hash."""
    spark: SparkSession = encoded.sparkSession
    checkpoint_dir(spark)
    # Several passes read the rows (class sizes, bucket counts, the split):
    # cut the lineage once so the upstream chain runs only once.
    encoded = encoded.checkpoint(eager=True)
    sizes = {r["winner"]: r["rows"] for r in
             encoded.groupBy("winner").agg(F.count(F.lit(1)).alias("rows")).collect()}
    quota = split_quotas(sizes)
    quotas = spark.createDataFrame(sorted(quota.items()), "winner string, _quota long")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in encoded.columns])
    keyed = encoded.withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    # Rows per (class, bucket), then how many rows lie in earlier buckets.
    buckets = keyed.groupBy("winner", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("winner").orderBy("_bucket")
                              .rowsBetween(Window.unboundedPreceding, -1))
    buckets = (buckets.withColumn("_before", F.coalesce(before, F.lit(0)))
               .join(F.broadcast(quotas), "winner"))
    # One row per (class, bucket): a size bounded by classes * 2**bucket_bits.
    marked = keyed.join(F.broadcast(buckets.select("winner", "_bucket", "_n", "_before", "_quota")),
                        ["winner", "_bucket"])
    below = marked.filter(F.col("_before") + F.col("_n") <= F.col("_quota")).withColumn("split", F.lit("test"))
    above = marked.filter(F.col("_before") >= F.col("_quota")).withColumn("split", F.lit("train"))
    # Only the bucket in which a class's quota ends is ranked.
    edge = marked.filter((F.col("_before") < F.col("_quota"))
                         & (F.col("_before") + F.col("_n") > F.col("_quota")))
    inside = Window.partitionBy("winner", "_bucket").orderBy("_h", *encoded.columns)
    edge = edge.withColumn("split", F.when(
        F.col("_before") + F.row_number().over(inside) <= F.col("_quota"), "test").otherwise("train"))
    return below.unionByName(above).unionByName(edge).select(*encoded.columns, "split")


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows, hold-out rows and training rows per winner."""
    return split.groupBy("winner").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"))


def valid_fixtures(fixtures: DataFrame, vocab: DataFrame) -> DataFrame:
    """Each fixture with the first rule it breaks (null when it can be scored):
    unknown_team, same_team, toss_winner_not_playing, unknown_venue, bad_decision."""
    teams = vocab.filter(F.col("domain") == TEAM).select(F.col("value").alias("_t"))
    venues = vocab.filter(F.col("domain") == VENUE).select(F.col("value").alias("_v"))
    flagged = fixtures
    for c in ("team1", "team2"):
        flagged = flagged.join(teams.withColumn(f"_{c}_known", F.lit(True)),
                               F.col(c) == F.col("_t"), "left").drop("_t")
    flagged = flagged.join(venues.withColumn("_venue_known", F.lit(True)),
                           F.col("venue") == F.col("_v"), "left").drop("_v")
    playing = F.coalesce((F.col("toss_winner") == F.col("team1")) | (F.col("toss_winner") == F.col("team2")),
                         F.lit(False))
    reason = (F.when(F.col("_team1_known").isNull() | F.col("_team2_known").isNull(), "unknown_team")
              .when(F.col("team1") == F.col("team2"), "same_team")
              .when(~playing, "toss_winner_not_playing")
              .when(F.col("_venue_known").isNull(), "unknown_venue")
              .when(~F.coalesce(F.col("toss_decision").isin(*C.VALID_TOSS_DECISIONS), F.lit(False)),
                    "bad_decision"))
    return flagged.select(*fixtures.columns, reason.alias("reason"))


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Distinct teams (over both teams, the toss winner and the winner),
    venues and toss decisions among the training rows, as one row."""
    teams = (rows.select(F.explode(F.array(*DOMAIN_COLUMNS[TEAM])).alias("team"))
             .select(F.count_distinct("team")).scalar())
    return rows.agg(F.count_distinct("venue").alias("venues"),
                    F.count_distinct("toss_decision").alias("toss_decisions")).select(
        teams.alias("teams"), "venues", "toss_decisions")
