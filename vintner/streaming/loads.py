"""Loads and validation driven by Structured Streaming over saved responses.

Saved responses arrive as files. Each micro-batch is first written to an inbox folder keyed by
the micro-batch id, so a replayed micro-batch overwrites its own files instead of adding copies.
Work is then done per fetch over the inbox, so envelopes saved late still join their fetch and no
lateness bound drops anything (there is no watermark: revisions arrive years late by design).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.plans import load
from vintner.plans.catalogue import verify_series_titles
from vintner.plans.warehouse import stored_catalogue
from vintner.sources.responses import QUARANTINE_COLUMNS, quarantine_invalid_points

DATA_RESPONSE_SCHEMA = (
    "fetch_id int, vector_id bigint, fetched_at timestamp, requested_n int, status string, object_json string"
)


def response_stream(spark: SparkSession, folder: str, file_glob: str = "data_responses*.parquet",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Saved data responses in ``folder`` as a stream: Parquet files, or folders of them, that match ``file_glob``."""
    reader = spark.readStream.schema(DATA_RESPONSE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The braces make any name a pattern; Spark takes a plain path for a folder, which a single file is not.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _inbox(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DATA_RESPONSE_SCHEMA + ", epoch long").parquet(f"{root}/inbox")


def _to_inbox(batch: DataFrame, root: str, epoch: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root}/inbox/epoch={epoch}")


def validate_stream(stream: DataFrame, catalogue_ids: DataFrame, root: str) -> None:
    """Run the validation stream until its input is exhausted, appending quarantined rows once each.

    Per micro-batch, the fetches it touched are validated again over everything received so far
    (so a duplicate whose copies arrive in different micro-batches is found), and only rows not
    already stored by earlier micro-batches are written, under this micro-batch's id.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _to_inbox(batch, root, epoch)
        touched = batch.select("fetch_id").distinct()
        received = _inbox(spark, root).drop("epoch").join(touched, "fetch_id", "left_semi")
        found = quarantine_invalid_points(received, catalogue_ids)
        if _exists(spark, f"{root}/quarantine"):
            earlier = spark.read.parquet(f"{root}/quarantine").where(F.col("epoch") != epoch).drop("epoch")
            same = [found[c].eqNullSafe(earlier[c]) for c in QUARANTINE_COLUMNS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            found = found.join(earlier, cond, "left_anti")
        found.write.mode("overwrite").parquet(f"{root}/quarantine/epoch={epoch}")

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoints/validation")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine").select(*QUARANTINE_COLUMNS)


def _loaded_envelopes(spark: SparkSession, root: str) -> dict[int, int]:
    """How many envelopes each streamed fetch had when it was last loaded; one small row per load."""
    if not _exists(spark, f"{root}/stream-loads"):
        return {}
    rows = spark.read.parquet(f"{root}/stream-loads").groupBy("fetch_id").agg(F.max("envelopes").alias("n")).collect()
    return {r["fetch_id"]: r["n"] for r in rows}


def _ready_fetches(wh: load.Warehouse, root: str, catalogue: DataFrame, final: bool) -> None:
    """Load, in fetch order, every received fetch not yet recorded in the ledger.

    A fetch is complete once an envelope has arrived for every catalogued series (each fetch
    requests them all), or when the input is exhausted (``final``). Loading stops at the first
    incomplete fetch so batches keep fetch order. A fetch that gained envelopes after its load is loaded
    again as a new batch, which writes only what they add; points that later fetches have landed keep their values.
    """
    spark = wh.spark
    inbox = _inbox(spark, root).drop("epoch")
    fetch_ids = [r["fetch_id"] for r in inbox.select("fetch_id").distinct().orderBy("fetch_id").collect()]
    events = wh.ledger().where(F.col("fetch_id").isNotNull())
    loaded = _loaded_envelopes(spark, root)
    done = {r["fetch_id"] for r in events.where(F.col("status").isin("succeeded", "failed")).collect()}
    stopped = {r["fetch_id"]: r for r in events.where(F.col("status") == "running").collect()}
    wanted = catalogue.select("vector_id").distinct()
    for fetch_id in fetch_ids:
        fetch = inbox.where(F.col("fetch_id") == fetch_id)
        envelopes = fetch.count()
        if fetch_id in done and envelopes <= loaded.get(fetch_id, envelopes):
            continue
        if not final and wanted.join(fetch.select("vector_id"), "vector_id", "left_anti").limit(1).count() > 0:
            break
        resume = None
        if fetch_id in stopped:
            r = stopped[fetch_id]
            resume = dict(batch_id=int(r["batch_id"]), mode=r["mode"], latest_n=int(r["latest_n"]),
                          started_at=r["started_at"])
        # Noted before the load: envelopes that come later are then known to be missing from it.
        spark.createDataFrame([(fetch_id, envelopes)], "fetch_id int, envelopes long").write.mode("append").parquet(
            f"{root}/stream-loads")
        later = wh.ledger().where((F.col("fetch_id") > fetch_id) & (F.col("status") == "succeeded")).select("batch_id").collect()
        load.load_fetch(wh, fetch, fetch_id, resume=resume, newer=[r["batch_id"] for r in later])


def load_stream(wh: load.Warehouse, stream: DataFrame, definitions: DataFrame, title_responses: DataFrame,
                root: str, input_complete: bool = False) -> None:
    """Load saved fetches as they arrive, one batch per fetch, exactly once across restarts.

    A fetch waits, over restarts too, until every catalogued series has answered. ``input_complete`` says
    that nothing more will come, so that fetches with missing answers are loaded as they are.

    Titles are verified and the catalogue replaced before anything else, as in the ordered batch
    load. The ledger records each loaded fetch id, so a restart skips what is done.
    """
    catalogue = stored_catalogue(definitions)
    if verify_series_titles(catalogue, title_responses).limit(1).count() > 0:
        raise load.TitleMismatch("published titles differ from the catalogue; nothing was written")
    wh.replace_catalogue(definitions)
    catalogue = wh.catalogue()

    def on_batch(batch: DataFrame, epoch: int) -> None:
        _to_inbox(batch, root, epoch)
        _ready_fetches(wh, root, catalogue, final=False)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoints/load")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if input_complete and _exists(wh.spark, f"{root}/inbox"):
        _ready_fetches(wh, root, catalogue, final=True)
