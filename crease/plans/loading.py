"""Batch jobs that write: the table load, CSV export, the analysis report and
keyed updates of the stored matches table.

Tables are written as validated versions (see ``crease.sources.store``):
a version becomes visible only after it has been read back and checked, so a
failed run leaves the previous tables readable and a rerun never duplicates.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import cricket as C
from crease.operators import analytics as A
from crease.operators import linking, match_index, merge, publish
from crease.operators.lists import short_list
from crease.plans.chain import Chain
from crease.session import storage_dir
from crease.sources import files, sinks, store
from crease.sources.tables import RawInputs


def _count(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def _first(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def check_matches(staged: DataFrame) -> list[str]:
    """Failures of a staged matches table: key and text-length rules."""
    failures = []
    if _first(staged.groupBy("match_id").count().filter(F.col("match_id").isNull() | (F.col("count") > 1))):
        failures.append("match_id is null or repeated")
    too_long = F.lit(False)
    for c, n in C.MATCH_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    if _first(staged.filter(too_long)):
        failures.append("text longer than its declared length")
    return failures


def deliveries_checker(matches: DataFrame):
    """Checks of a staged deliveries table against the published matches."""
    def check(staged: DataFrame) -> list[str]:
        failures = []
        if _first(publish.missing_parent_ids(staged, matches)):
            failures.append("match_id without a published match")
        ids = staged.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("d"),
                         F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        if ids["n"] and (ids["d"] != ids["n"] or ids["lo"] != 1 or ids["hi"] != ids["n"]):
            failures.append("ids are not 1..n")
        return failures
    return check


def _stored(df: DataFrame, root: str, checks=None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and read it back."""
    return df.sparkSession.read.parquet(store.publish_version(df, root, checks))


def _by_year(matches: DataFrame) -> DataFrame:
    """Matches with the year that their stored table is cut by, gathered into few files a year."""
    return matches.withColumn("_year", F.year("date")).hint("rebalance", "_year")


def store_matches(matches: DataFrame, root: str) -> DataFrame:
    """Replace the matches table at ``root`` once its checks pass, and return it as stored."""
    store.PartitionedTable(root, ["_year"]).change(_by_year(matches), whole=True, checks=check_matches)
    return store.read_current(matches.sparkSession, root)


def publish_matches_table(chain: Chain, root: str) -> DataFrame:
    """Publish the matches table under ``root`` and return it as stored.

    The info files are parsed once and the sheets linked once; both results are
    stored.  Rejected info files, sheets with a bad date and quarantined sheets are
    stored with their reasons.  The new matches table replaces the old one only after
    its checks pass; no other table changes.
    """
    kept = F.col("reason").isNull()
    info = _stored(match_index.parse_info_files(chain.inputs.info_files, chain.teams), f"{root}/info_files_parsed")
    store.publish_version(info.filter(~kept).select("file_name", "reason"), f"{root}/info_file_rejects")
    store.publish_version(chain.match_sheet_rejects, f"{root}/match_sheet_rejects")
    index = info.filter(kept).select("match_id", "index_date", "team_lo", "team_hi")
    linked = _stored(linking.link_match_ids(chain.clean_matches, index).drop("gap"), f"{root}/matches_linked")
    store.publish_version(publish.quarantined_matches(linked), f"{root}/matches_quarantine")
    return store_matches(publish.publish_matches(linked), f"{root}/matches")


def publish_deliveries_table(chain: Chain, root: str, matches: DataFrame) -> DataFrame:
    """Publish the deliveries of the stored ``matches`` under ``root`` and return them.

    The balls are cleaned once and stored.  Balls without a published match go to a
    quarantine table.  The deliveries table is replaced only after its checks pass.
    """
    balls = _stored(chain.clean_deliveries, f"{root}/deliveries_clean")
    store.publish_version(publish.orphan_ball_rows(balls, matches), f"{root}/deliveries_quarantine")
    return _stored(publish.publish_deliveries(balls, matches), f"{root}/deliveries", deliveries_checker(matches))


def load_tables(chain: Chain, root: str) -> DataFrame:
    """Take the raw inputs to published matches and deliveries tables under
    ``root`` and report row counts per stage.

    The matches table is published first, and the deliveries table is built from
    the published matches as read back, so it can only reference matches that exist.
    """
    root = root.rstrip("/")
    matches = publish_matches_table(chain, root)
    publish_deliveries_table(chain, root, matches)
    stored = lambda name: store.read_current(chain.spark, f"{root}/{name}")
    linked = stored("matches_linked")
    # Counts of whole stored tables come from file footers.
    stages = [
        _count(chain.inputs.info_files, "index_files"),
        _count(stored("info_files_parsed").filter(F.col("reason").isNull()), "match_index"),
        _count(chain.inputs.raw_matches, "matches_raw"),
        _count(linked, "matches_clean"),
        _count(linked.filter(F.col("match_id").isNull()), "matches_unmapped"),
        _count(matches, "matches_published"),
        _count(stored("matches_quarantine"), "matches_quarantined"),
        _count(chain.inputs.raw_deliveries, "deliveries_raw"),
        _count(stored("deliveries_clean"), "deliveries_clean"),
        _count(stored("deliveries"), "deliveries_published"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


def match_balls(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each published match with its number of ball rows and their total runs."""
    totals = deliveries.groupBy("match_id").agg(F.count(F.lit(1)).alias("balls"), F.sum("total_runs").cast("long").alias("runs"))
    return matches.join(totals, "match_id", "left").select(
        "match_id", "date", "venue", "winner", "player_of_match", F.coalesce("balls", F.lit(0)).alias("balls"), "runs")


def load_raw_files(spark: SparkSession, folder: str, team_aliases: DataFrame | None, root: str) -> DataFrame:
    """Load a folder of raw files into published tables under ``root`` and return
    each published match with its balls and runs.

    The folder holds the match-sheet export ``matches.csv`` and, in ``feed``, the info
    files (``<id>_info.csv``) and delivery shards (any other ``.csv``).  If the feed has
    ``all_matches.csv``, deliveries come from that file alone.  What the files hold is
    first stored as tables, so each file is read once.  Shards that can't be read are
    skipped whole and listed in the table ``shards_skipped`` with the reason.
    """
    folder, root = folder.rstrip("/"), root.rstrip("/")
    shards = files.read_delivery_shards(spark, f"{folder}/feed")
    store.publish_version(shards.skipped, f"{root}/shards_skipped")
    inputs = RawInputs(
        raw_matches=_stored(files.read_match_sheets(spark, f"{folder}/{files.MATCH_SHEETS}"), f"{root}/raw_matches"),
        info_files=_stored(files.read_info_files(spark, f"{folder}/feed"), f"{root}/info_files"),
        raw_deliveries=_stored(shards.rows, f"{root}/raw_deliveries"),
        fixtures=None, team_aliases=team_aliases)
    load_tables(Chain(spark, inputs=inputs), root)
    return match_balls(store.read_current(spark, f"{root}/matches"), store.read_current(spark, f"{root}/deliveries"))


def export_clean_csv(chain: Chain, folder: str) -> DataFrame:
    """Write the linked match sheets (feed id first) and the cleaned ball rows
    of linked matches as headed CSV folders with gzip-compressed parts; returns
    (table, path, rows) as read back from the written files."""
    spark = chain.spark
    folder = folder.rstrip("/")
    linked = chain.linked.select(*C.MATCH_COLUMNS)
    ids = short_list(linked.select("match_id").filter(F.col("match_id").isNotNull()).distinct())
    balls = chain.clean_deliveries.join(ids, "match_id", "left_semi")
    written = []
    for name, df in (("matches", linked), ("deliveries", balls)):
        path = sinks.write_csv(df, f"{folder}/{name}", compression="gzip")
        back = spark.read.option("header", True).csv(path)
        written.append(back.agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"))
    return written[0].unionByName(written[1])


# The seven result sets of the batch report, in report order.
REPORTS = {
    "team_wins": lambda m, d: A.team_wins(m),
    "matches_per_season": lambda m, d: A.matches_per_season(m),
    "toss_impact": lambda m, d: A.toss_impact(m),
    "top_batsmen": lambda m, d: A.top_batsmen(d),
    "top_bowlers": lambda m, d: A.top_bowlers(d),
    "venue_scoring": lambda m, d: A.venue_scoring(d),
    "most_played_venues": lambda m, d: A.most_played_venues(m),
}


def analysis_report(matches: DataFrame, deliveries: DataFrame, folder: str) -> DataFrame:
    """Run the seven fixed queries and write each result set as a headed CSV
    folder for charts and dashboards; returns (report, path, rows)."""
    spark = matches.sparkSession
    folder = folder.rstrip("/")
    parts = []
    for name, query in REPORTS.items():
        path = sinks.write_csv(query(matches, deliveries).coalesce(1), f"{folder}/{name}")
        back = spark.read.option("header", True).csv(path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_stored_matches(batch: DataFrame, root: str) -> None:
    """Merge a batch of corrected or new match rows into the stored matches
    table at ``root`` by match id; rows absent from the batch are unchanged.

    Only the years that the batch's matches have, or had before, are written anew, and
    all of them change in one step once the table's checks pass.  A batch repeating a
    match id is rejected before anything is written."""
    spark = batch.sparkSession
    table = store.PartitionedTable(root, ["_year"])
    stored = table.read(spark)
    batch = _by_year(batch).select(*stored.columns)
    touched = (stored.join(batch.select("match_id"), "match_id", "left_semi").select("_year")
               .union(batch.select("_year")).distinct())
    years = [r[0] for r in touched.collect()]
    merged = merge.upsert(stored.filter(F.col("_year").isin(years)), batch, "match_id")
    table.change(merged.hint("rebalance", "_year"), checks=check_matches,
                 replaced=spark.createDataFrame([(y,) for y in years], "_year int"))


# --- jobs over a folder of raw tables ------------------------------------------

def table_root(spark: SparkSession, folder: str, kind: str = "tables") -> str:
    """Where the tables made from the raw tables in ``folder`` are stored."""
    key = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{storage_dir(spark)}/crease-{kind}/{key}"


def load_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables in ``folder`` into versioned tables, which later sessions
    find under ``table_root``, and report the row count of every stage."""
    return load_tables(Chain(spark, folder), table_root(spark, folder))


def publish_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the matches table of the raw tables in ``folder``."""
    return publish_matches_table(Chain(spark, folder), table_root(spark, folder))


def publish_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the matches table, then publish and return the deliveries table."""
    chain, root = Chain(spark, folder), table_root(spark, folder)
    return publish_deliveries_table(chain, root, publish_matches_table(chain, root))


def foreign_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ball rows without a published match and count them per match id."""
    chain = Chain(spark, folder)
    orphans = _stored(publish.orphan_ball_rows(chain.clean_deliveries, chain.matches),
                      f"{table_root(spark, folder)}/deliveries_quarantine")
    return orphans.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))


def export_clean_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export linked sheets and cleaned ball rows as CSV into a new folder."""
    out = f"{table_root(spark, folder, 'exports')}/{uuid.uuid4().hex}"
    return export_clean_csv(Chain(spark, folder), out)


def analysis_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven report result sets for the tables built from ``folder``."""
    chain = Chain(spark, folder)
    out = f"{table_root(spark, folder, 'reports')}/{uuid.uuid4().hex}"
    return analysis_report(chain.matches, chain.deliveries, out)
