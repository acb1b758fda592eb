"""Landed results CSV files: scan, tag with league and season, union by name.

Each season file of a division lands as ``landing/results/<season>/<division>.csv``.
The season is an opaque four-character code taken from the path and is never
used for ordering.
"""

from __future__ import annotations

import csv
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

# Columns of a results CSV the library keeps; the rest of the file is ignored.
CSV_KEPT_COLUMNS = ("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG")

CSV_STRING_SCHEMA = (
    "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string, FTR string, "
    "HTHG string, HTAG string, Referee string, HS string, `AS` string, HC string, AC string, HF string, "
    "AF string, HY string, AY string, HR string, AR string, AvgH string, AvgD string, AvgA string, "
    "AvgO25 string, AvgU25 string"
)

SCAN_COLUMNS = (
    "source_file",
    "line_no",
    "loaded_at",
    "league",
    "season",
    "Date",
    "HomeTeam",
    "AwayTeam",
    "FTHG",
    "FTAG",
)


def season_from_path(path_col) -> F.Column:
    """The four-character season code after ``landing/results/``."""
    return F.substring(F.substring_index(path_col, "landing/results/", -1), 1, 4)


def scan_results(rows: DataFrame) -> DataFrame:
    """Tag landed result rows with league (the division) and season (from the path).

    One row out per row in, repeated rows included; the five kept CSV cells are
    copied unchanged as strings.
    """
    return rows.select(
        "source_file",
        "line_no",
        "loaded_at",
        F.col("Div").alias("league"),
        season_from_path(F.col("source_file")).alias("season"),
        *CSV_KEPT_COLUMNS,
    )


def read_results_csv(spark: SparkSession, paths, schema: str = CSV_STRING_SCHEMA) -> DataFrame:
    """Read landed results CSV files with an explicit all-string schema.

    Files are read whole (``multiLine``), so every file stays in one task and its
    line numbers follow file order; files of different header layouts can be read
    in separate calls and combined with :func:`union_seasons`.  ``loaded_at`` is
    the file's modification time.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .csv(list(paths))
        .withColumn("__path", F.col("_metadata.file_path"))
        .withColumn("loaded_at", F.col("_metadata.file_modification_time"))
        .withColumn("__seq", F.monotonically_increasing_id())
    )
    w = Window.partitionBy("__path").orderBy("__seq")
    rel = F.regexp_extract(F.col("__path"), r"(landing/results/.*)$", 1)
    return raw.select(
        F.when(rel == "", F.col("__path")).otherwise(rel).alias("source_file"),
        F.row_number().over(w).cast("int").alias("line_no"),
        "loaded_at",
        *[c for c in raw.columns if not c.startswith("__") and c != "loaded_at"],
    )


def read_seasons(spark: SparkSession, root: str, seasons, season_of=season_from_path) -> DataFrame:
    """All result files of ``seasons`` under ``root``, every cell under its own column name, plus ``season``.

    Files may differ in their columns and in the order of them: files with the
    same header line are read together.  Cells are strings as written, empty
    ones NULL.  A season without files is reported and skipped.  ``season_of``
    takes the season from a file's path.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(root)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
        .withColumns({"season": season_of(F.col("path")), "n": F.monotonically_increasing_id()})
        .where(F.col("season").isin(list(seasons)))
    )
    headers = lines.groupBy("season", "path").agg(F.min_by("value", F.struct("start", "n")).alias("header"))
    found = headers.groupBy("header").agg(F.collect_list("path").alias("paths"), F.collect_set("season").alias("seasons")).collect()
    for season in sorted(set(seasons).difference(*[r.seasons for r in found])):
        log.warning("season %s has no file", season)
    frames = []
    for layout in found:
        names, files = next(csv.reader([layout.header])), [unquote(p) for p in layout.paths]
        schema = StructType([StructField(n, StringType()) for n in names])
        reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', lineSep="\n")
        rows = reader.option("recursiveFileLookup", True).csv(files)
        cells = [F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`")).alias(n) for n in names]
        frames.append(rows.select(season_of(F.col("_metadata.file_path")).alias("season"), *cells))
    return union_seasons(frames)


def union_seasons(frames) -> DataFrame:
    """UNION ALL of season scans by column name; columns missing in one are NULL."""
    frames = [f for f in frames if f is not None]
    if not frames:
        raise ValueError("no season could be read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
