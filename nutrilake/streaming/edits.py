"""Keep the catalogue current from the change feed with Structured Streaming.

The feed is read as a file stream.  Each barcode's winning edit is kept by a
streaming aggregation (``max_by`` over (edited_at, edit_id)) whose state
lives in the checkpoint, so a restart loses and repeats nothing, an older
edit arriving late never overwrites a newer one, repeated deliveries have no
effect, and deletes stay as tombstones that block resurrection by older
writes.  In update mode each micro-batch emits only the barcodes it changed;
``foreachBatch`` writes them, idempotently per batch id, to a change table.
The current table is the start table compacted with those changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nutrilake.functions.documents import keep_rows, with_document
from nutrilake.functions.grades import resolve_grade
from nutrilake.functions.numbers import pct_half_up
from nutrilake.operators import edits as E
from nutrilake.operators.clustering import ml_features, product_clusters
from nutrilake.operators.edits import effective_edits, parse_payloads, start_rows
from nutrilake.operators.enrich import enrich_products
from nutrilake.schemas import EDIT_SCHEMA, PROCESSED_FIELDS, RAW_FIELDS
from nutrilake.sources.tables import store_and_read_back

HOUR_MICROS = 3_600_000_000


def _versions(changes: DataFrame) -> DataFrame:
    """Effective edits as (code, _ord, _deleted, _row, _version_at)."""
    return changes.select(
        "code",
        F.struct(F.lit(1).alias("p"), F.col("edited_at").alias("t"), F.col("edit_id").alias("e")).alias("_ord"),
        (F.col("action") == "delete").alias("_deleted"),
        "_row",
        F.col("edited_at").alias("_version_at"),
    )


def _start_versions(dump: DataFrame) -> DataFrame:
    return start_rows(dump).select(
        "code",
        F.struct(
            F.lit(0).alias("p"),
            F.lit(None).cast("timestamp").alias("t"),
            F.lit(None).cast("long").alias("e"),
        ).alias("_ord"),
        F.lit(False).alias("_deleted"),
        "_row",
        "_version_at",
    )


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("code").agg(
        F.max_by(F.struct("_deleted", "_row", "_version_at"), F.col("_ord")).alias("_w"),
        F.max("_ord").alias("_ord"),
    ).select(
        "code",
        "_ord",
        F.col("_w._deleted").alias("_deleted"),
        F.col("_w._row").alias("_row"),
        F.col("_w._version_at").alias("_version_at"),
    )


def _enriched(versions: DataFrame) -> DataFrame:
    """Processed rows of changed barcodes; deleted or unnamed products become tombstones."""
    named = ~F.col("_deleted") & F.col("_row.product_name").isNotNull()
    live = versions.filter(named).select(
        "code", "_ord", *[F.col("_row")[c].alias(c) for c in RAW_FIELDS]
    )
    processed = enrich_products(live, keep=["code", "_ord"]).select(
        "code", "_ord", F.lit(False).alias("_deleted"), F.struct(*PROCESSED_FIELDS).alias("_prow")
    )
    gone = versions.filter(~named).select(
        "code",
        "_ord",
        F.lit(True).alias("_deleted"),
        F.lit(None).cast(processed.schema["_prow"].dataType).alias("_prow"),
    )
    return processed.unionByName(gone)


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed under folder ``source`` as a stream of edits."""
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_product_stream(
    spark: SparkSession,
    dump: DataFrame,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    enrich: bool = True,
) -> None:
    """Apply the feed under ``source`` to the product tables under ``out_dir``.

    Writes ``start`` (the export's product table, once), ``changes`` (winning
    raw version of each changed barcode, one folder per micro-batch) and,
    with ``enrich``, ``processed_start`` and ``processed_changes``.  Edits with
    broken payloads go to ``quarantined_edits``.  Runs every available file and
    stops; run it again to pick up new files.
    """
    start_path = f"{out_dir}/start"
    if not _exists(spark, start_path):
        _start_versions(dump).write.mode("overwrite").parquet(start_path)
    # Looked up on its own, since a run may have stopped between the two writes.
    if enrich and not _exists(spark, f"{out_dir}/processed_start"):
        _enriched(spark.read.parquet(start_path)).write.mode("overwrite").parquet(f"{out_dir}/processed_start")

    stream = _latest(_versions(effective_edits(read_feed(spark, source, max_files_per_trigger))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        if enrich:
            changed = spark.read.parquet(f"{out_dir}/changes/batch={batch_id}")
            _enriched(changed).write.mode("overwrite").parquet(
                f"{out_dir}/processed_changes/batch={batch_id}"
            )

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _quarantine(read_feed(spark, source, max_files_per_trigger), f"{out_dir}/quarantined_edits", f"{checkpoint.rstrip('/')}-quarantine")


def _quarantine(feed: DataFrame, path: str, checkpoint: str) -> None:
    """Append writes whose payload is missing or cannot load, with the reason, to the table at ``path``."""
    broken = keep_rows(parse_payloads(feed), F.col("payload_reason").isNotNull())
    rows = broken.select(*EDIT_SCHEMA.names, F.col("payload_reason").alias("reason"))
    stream = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def quarantined_edits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The edits that ``run_product_stream`` set aside, each once, with the reason."""
    schema = StructType([*EDIT_SCHEMA.fields, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/quarantined_edits").dropDuplicates(["edit_id"])


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _merged_up_to(spark: SparkSession, start: str) -> int:
    """The last batch that a merged start table holds; -1 before the first merge."""
    log = f"{start}-merges"
    return spark.read.parquet(log).agg(F.max("batch")).first()[0] if _exists(spark, log) else -1


def _latest_rows(spark: SparkSession, start: str, changes: str, row: str) -> DataFrame:
    """The latest state of each barcode, deleted ones included, from the last merged table and the batches after it."""
    merged = _merged_up_to(spark, start)
    base = spark.read.parquet(start if merged < 0 else f"{start}-{merged}")
    if _exists(spark, changes):
        base = base.unionByName(spark.read.parquet(changes).filter(F.col("batch") > merged).drop("batch"))
    cols = ["_deleted", row] + (["_version_at"] if "_version_at" in base.columns else [])
    return base.groupBy("code").agg(F.max_by(F.struct(*cols), F.col("_ord")).alias("_w"), F.max("_ord").alias("_ord"))


def _compact(spark: SparkSession, start: str, changes: str, row: str) -> DataFrame:
    return _latest_rows(spark, start, changes, row).filter(~F.col("_w._deleted"))


def merge_batches(spark: SparkSession, out_dir: str) -> None:
    """Fold the finished batches of ``run_product_stream`` into new start tables, so that reads need not go through them.

    A merged table counts only once its log names it, and the log is written
    last: after a crash the earlier table and all batches are still in use.
    Deleted products stay as markers, which keep older edits from reviving them.
    """
    for start, changes, row in [("start", "changes", "_row"), ("processed_start", "processed_changes", "_prow")]:
        start, changes = f"{out_dir}/{start}", f"{out_dir}/{changes}"
        if not _exists(spark, changes) or not _exists(spark, start):
            continue
        last = spark.read.parquet(changes).agg(F.max("batch")).first()[0]
        if last is None or last <= _merged_up_to(spark, start):
            continue
        latest = _latest_rows(spark, start, changes, row)
        latest.select("code", "_ord", "_w.*").write.mode("overwrite").parquet(f"{start}-{last}")
        spark.range(1).select(F.lit(last).alias("batch")).write.mode("append").parquet(f"{start}-merges")


def current_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current raw product table, one row per barcode, with ``version_at``."""
    latest = _compact(spark, f"{out_dir}/start", f"{out_dir}/changes", "_row")
    return latest.select(
        *[F.col("_w._row")[c].alias(c) for c in RAW_FIELDS],
        F.col("_w._version_at").alias("version_at"),
    )


def current_processed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current processed product table, one row per named barcode."""
    latest = _compact(spark, f"{out_dir}/processed_start", f"{out_dir}/processed_changes", "_prow")
    return latest.select(*[F.col("_w._prow")[c].alias(c) for c in PROCESSED_FIELDS])


def current_clusters(spark: SparkSession, out_dir: str, centroids: DataFrame) -> DataFrame:
    """Cluster assignments of the current processed table, standardised on that table."""
    return product_clusters(ml_features(current_processed(spark, out_dir)), centroids)


def _run_batches(stream: DataFrame, write, checkpoint: str) -> None:
    """Hand every available micro-batch to ``write`` and stop."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()


def run_hourly_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count on-time edits per event-time hour and action, with a one-hour watermark.

    Files must arrive in the order of ``received_at``, and edits received at
    the same moment together.  Spark moves its watermark between micro-batches
    only; here it bounds the memory of repeated deliveries.  Whether an edit is
    late is judged edit by edit: every batch stores the greatest ``edited_at``
    so far, which the next one takes up.  The counts are therefore the same
    for any batch size.  An hour that the watermark has passed is stored once
    under ``final``.
    """
    feed = read_feed(spark, source, max_files_per_trigger).select("edit_id", "action", "edited_at", "received_at")
    # Spark also drops what lies exactly on its watermark, which is not late yet.
    distinct = feed.withWatermark("edited_at", "3601 seconds").dropDuplicatesWithinWatermark(["edit_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_high(spark, out_dir, batch_id)
        batch = batch.persist()
        try:
            E.edit_counts_hourly(batch, earlier).write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")
            highs = [x for x in (earlier, batch.agg(F.max(F.unix_micros("edited_at"))).first()[0]) if x is not None]
        finally:
            batch.unpersist()
        if not highs:
            return
        end = F.unix_micros("window_start") + HOUR_MICROS
        done = end <= max(highs) - E.LATENESS_MICROS
        if earlier is not None:
            done = done & (end > earlier - E.LATENESS_MICROS)
        counts = spark.read.parquet(f"{out_dir}/counts").filter(F.col("batch") <= batch_id)
        _add_up(counts.filter(done)).write.mode("overwrite").parquet(f"{out_dir}/final/batch={batch_id}")
        # Written last: a batch that was cut short is counted again from the same mark.
        spark.range(1).select(F.lit(max(highs)).cast("long").alias("high")).write.mode("overwrite").parquet(f"{out_dir}/marks/batch={batch_id}")

    _run_batches(distinct, write_batch, checkpoint)


def _earlier_high(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    """The greatest ``edited_at`` of all batches before ``batch_id``."""
    if not _exists(spark, f"{out_dir}/marks"):
        return None
    return spark.read.parquet(f"{out_dir}/marks").filter(F.col("batch") < batch_id).agg(F.max("high")).first()[0]


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "action").agg(F.sum("edit_count").alias("edit_count"))


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All counts that ``run_hourly_counts`` stored, those of hours that are still open included."""
    return _add_up(spark.read.parquet(f"{out_dir}/counts"))


def _grade_states(rows: DataFrame) -> DataFrame:
    """(code, edited, at, number, listed, grade) of ``product_versions``: what each state adds to the grade counts."""
    parsed = with_document(rows, "text")
    text = lambda key: F.try_variant_get("_doc", f"$.{key}", "string")
    name = F.try_variant_get("_doc", "$.product_name", "variant")
    listed = ~F.col("deleted") & (name.isNull() | ~F.is_variant_null(name))
    return parsed.select("code", "order.*", listed.alias("listed"), resolve_grade(text("nutriscore_grade"), text("nutrition_grade_fr")).alias("grade"))


def _grade_counts(states: DataFrame) -> DataFrame:
    return states.filter("listed").groupBy(F.col("grade").alias("nutriscore")).agg(F.count("*").alias("product_count"))


def run_grade_counts(spark: SparkSession, dump: DataFrame, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the number of products of each grade current while the feed under ``source`` is read.

    A table of one short row for each barcode holds its latest state, at first
    that of the export, which every edit replaces.  Each batch brings the table
    up to date and stores the new counts.  Two tables take turns, so a batch
    that was cut short starts again from what the one before it left.
    """
    start = f"{out_dir}/start"
    if not _exists(spark, start):
        none = spark.createDataFrame([], EDIT_SCHEMA)
        _grade_states(E.latest_versions(E.product_versions(dump, none))).write.mode("overwrite").parquet(start)
    if not _exists(spark, f"{out_dir}/grades"):
        _grade_counts(spark.read.parquet(start)).write.mode("overwrite").parquet(f"{out_dir}/grades/batch=-1")
    edited = _grade_states(E.edit_versions(read_feed(spark, source, max_files_per_trigger)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.parquet(f"{out_dir}/latest-{(batch_id - 1) % 2}" if batch_id else start)
        latest = known.unionByName(batch).groupBy("code").agg(F.max_by(F.struct(*known.columns[1:]), F.struct("edited", "at", "number")).alias("_last"))
        latest = store_and_read_back(latest.select("code", "_last.*"), f"{out_dir}/latest-{batch_id % 2}")
        _grade_counts(latest).write.mode("overwrite").parquet(f"{out_dir}/grades/batch={batch_id}")

    _run_batches(edited, write_batch, checkpoint)


def current_grades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The grade distribution that ``run_grade_counts`` has kept; shares are of all products, ungraded ones included."""
    stored = spark.read.parquet(f"{out_dir}/grades")
    counts = stored.filter(F.col("batch") == stored.agg(F.max("batch")).first()[0])
    # One row for each grade.
    total = F.sum("product_count").over(Window.partitionBy())
    return counts.withColumn("_all", total).filter("nutriscore IS NOT NULL").select("nutriscore", "product_count", pct_half_up("product_count", "_all").alias("percentage"))
