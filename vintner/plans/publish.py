"""Publishing: CSV downloads, the dashboard JSON document and the gate that guards both.

Exports are sorted and turned into text in parallel and kept on disk; a download that must be one file is
then copied out by one task, the only step whose width is fixed by the output format. JSON datasets are
dashboard-sized (bounded by months, checks or a top-k) and are serialised on the executors.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintner.functions.columns import decimal_text

CSV_FILES = ("monthly_long.csv", "rates_wide.csv", "industry_comparison.csv", "revisions.csv")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _move_single_part(spark: SparkSession, staging: str, target: str, extension: str) -> None:
    """Move the one part file Spark wrote under ``staging`` to ``target`` and drop the staging folder
    (both made by this run)."""
    fs, staging_path, jvm = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")
             and s.getPath().getName().endswith(extension)]
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(target_path.getParent())
    fs.rename(parts[0], target_path)
    fs.delete(staging_path, True)


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as positional decimal text (no exponent); other columns as they are."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(decimal_text(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv_file(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` (already in export order) as one UTF-8 CSV file with a header line.

    Fields holding a comma, quote or line break are quoted with inner quotes doubled; NULL is an
    empty field.
    """
    spark = df.sparkSession
    staging = f"{folder}/.staging-{uuid.uuid4().hex[:8]}"
    # Without the kept rows, the one writing task would also sort the whole export.
    ready = csv_ready(df).persist(StorageLevel.DISK_ONLY)
    ready.count()
    (
        ready.coalesce(1).write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8").option("lineSep", "\n")
        .csv(staging)
    )
    ready.unpersist()
    target = f"{folder}/{file_name}"
    _move_single_part(spark, staging, target, ".csv")
    return target


def write_csv(exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each export as one CSV file; report file name, header line and data line count."""
    spark = next(iter(exports.values())).sparkSession
    reports = []
    for file_name, df in exports.items():
        path = write_csv_file(df, folder, file_name)
        lines = spark.read.text(path).withColumn("_i", F.monotonically_increasing_id())
        header = lines.orderBy("_i").limit(1).select(
            F.col("value").alias("header"), F.lit(None).cast("long").alias("data_rows"))
        counted = lines.agg(F.lit(None).cast("string").alias("header"),
                            (F.count(F.lit(1)) - 1).cast("long").alias("data_rows"))
        reports.append(header.unionByName(counted).agg(
            F.lit(file_name).alias("file_name"), F.max("header").alias("header"), F.max("data_rows").alias("data_rows")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def json_array(df: DataFrame, order: list | None = None) -> DataFrame:
    """One row holding ``df`` as a JSON array text of objects (columns as keys, in order, NULLs kept)."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    position = F.row_number().over(Window.orderBy(*(order or [F.monotonically_increasing_id()])))
    numbered = df.select(position.alias("_pos"), record.alias("_json"))
    return numbered.agg(
        F.concat(F.lit("["), F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_json"))), lambda s: s["_json"]), ","),
            F.lit("]")).alias("json"),
        F.count(F.lit(1)).alias("rows"),
    )


def json_object(df: DataFrame) -> DataFrame:
    """One row holding the first row of a one-row ``df`` as a JSON object text (NULLs kept)."""
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(record.alias("json")).agg(F.first("json").alias("json"), F.count(F.lit(1)).alias("rows"))


def write_text_file(spark: SparkSession, text: DataFrame, folder: str, file_name: str) -> str:
    staging = f"{folder}/.staging-{uuid.uuid4().hex[:8]}"
    text.select("json").coalesce(1).write.mode("overwrite").text(staging)
    target = f"{folder}/{file_name}"
    _move_single_part(spark, staging, target, ".txt")
    return target


def _named(name: str):
    return lambda item: item["dataset"] == name


def write_json(datasets: dict[str, tuple[DataFrame, bool]], folder: str, document: str = "dashboard.json",
               summary: DataFrame | None = None, summary_file: str = "summary.json") -> DataFrame:
    """Write the datasets as one JSON document and the batch summary as its own file.

    ``datasets`` maps a name to ``(rows, single)``: a single dataset becomes one object, the
    others arrays, already in their publication order. Returns one row per dataset with the number
    of objects written, read back from the files.
    """
    spark = next(iter(datasets.values()))[0].sparkSession
    parts = []
    for name, (df, single) in datasets.items():
        part = json_object(df) if single else json_array(df)
        parts.append(part.select(F.lit(name).alias("dataset"), "json", "rows"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    body = union.agg(F.sort_array(F.collect_list(F.struct(
        F.lit(0).alias("_"), "dataset", "json"))).alias("items"))
    names = list(datasets)
    pieces = [F.concat(F.lit(json.dumps(n) + ":"),
                       F.filter("items", _named(n))[0]["json"]) for n in names]
    document_text = body.select(F.concat(F.lit("{"), F.concat_ws(",", *pieces), F.lit("}")).alias("json"))
    doc_path = write_text_file(spark, document_text, folder, document)
    written = spark.read.option("multiLine", True).json(doc_path)
    counts = [written.select(F.lit(n).alias("dataset"),
                             (F.lit(1) if datasets[n][1] else F.size(F.col(f"`{n}`"))).cast("long").alias("rows"))
              for n in names]
    if summary is not None:
        write_text_file(spark, json_object(summary), folder, summary_file)
        back = spark.read.option("multiLine", True).json(f"{folder}/{summary_file}")
        counts.append(back.select(F.lit("summary").alias("dataset"), F.count(F.lit(1)).over(Window.partitionBy())
                                  .cast("long").alias("rows")).limit(1))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
