"""In-play chances of a successful chase, before each over of the second innings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease import cricket as C

USUAL_OVERS = 20  # of an innings whose sheet names no limit
FEATURES = ["needed", "overs_left", "wickets_left", "needed_per_over", "needed_per_wicket", "resources"]


def chase_states(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per decided match and over of its second innings that starts with the
    chase still open: (match_id, over, chased) and what is known before the over.

    ``chased`` is 1 if the second innings ends with more runs than the first.
    """
    decided = matches.filter(F.col("winner") != C.NO_RESULT).select("match_id", F.coalesce("overs_limit", F.lit(USUAL_OVERS)).alias("_limit"))
    out = F.col("dismissal_kind").isNotNull() & (F.col("dismissal_kind") != C.RETIRED_HURT)
    overs = (deliveries.filter(F.col("innings").isin(1, 2))
             .groupBy("match_id", "innings", F.floor("ball").cast("int").alias("over"))
             .agg(F.sum(F.coalesce("total_runs", F.lit(0))).alias("_runs"), F.count(F.when(out, 1)).alias("_wickets")))
    # An innings has a few dozen overs, so its window stays small.
    innings = Window.partitionBy("match_id")
    before = innings.orderBy("innings", F.col("over").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    chasing = F.col("innings") == 2
    in_chase = lambda value: F.coalesce(F.sum(F.when(chasing, F.col(value))).over(before), F.lit(0))
    states = overs.select(
        "match_id", "innings", "over", in_chase("_runs").alias("_scored"), in_chase("_wickets").alias("_lost"),
        F.sum(F.when(~chasing, F.col("_runs"))).over(innings).alias("_first"),
        F.sum(F.when(chasing, F.col("_runs"))).over(innings).alias("_second"))
    states = states.filter(chasing & F.col("over").isNotNull() & (F.col("_scored") <= F.col("_first"))).join(decided, "match_id")
    needed = (F.col("_first") + 1 - F.col("_scored")).cast("double")
    left = F.greatest(F.col("_limit") - F.col("over"), F.lit(1)).cast("double")
    wickets = F.greatest(10 - F.col("_lost"), F.lit(1)).cast("double")
    return states.select(
        "match_id", "over", (F.col("_second") > F.col("_first")).cast("int").alias("chased"),
        needed.alias("needed"), left.alias("overs_left"), wickets.alias("wickets_left"), (needed / left).alias("needed_per_over"),
        (needed / wickets).alias("needed_per_wicket"), (left * wickets).alias("resources"))


def train_chase_model(states: DataFrame) -> PipelineModel:
    """A logistic regression of ``chased`` on what is known before the over."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="chased")]
    return Pipeline(stages=stages).fit(states)


def chase_probabilities(model: PipelineModel, states: DataFrame) -> DataFrame:
    """``states`` with the batting side's chance as ``probability``."""
    scored = model.transform(states).withColumn("_chance", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*states.columns, F.col("_chance").alias("probability"))


def chase_report(scored: DataFrame) -> DataFrame:
    """Per over: states, successful chases, mean chance and mean squared error (Brier score)."""
    return scored.groupBy("over").agg(
        F.count(F.lit(1)).alias("states"), F.sum("chased").alias("chased"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("probability") - F.col("chased")) ** 2).alias("brier"))
