"""Change-feed operators: deduplication, lateness, activity, history and state.

Edits may be delivered twice (identical rows), arrive late, carry broken
payloads, and concentrate on a few hot barcodes and one bulk account.  Every
per-key reduction here is an aggregate Spark combines partially before the
shuffle (``count``, ``max_by`` ...), and sequence logic goes through
``sequences.with_neighbour`` so no key is processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrilake.functions import documents as D
from nutrilake.functions.grades import resolve_grade
from nutrilake.operators.ingest import latest_products, modified_seconds, parse_lines
from nutrilake.operators.sequences import with_neighbour
from nutrilake.schemas import RAW_FIELDS
from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# Edits arriving more than this long behind the feed's event-time high mark are late.
LATENESS_MICROS = 3_600_000_000

WRITE_ACTIONS = ["create", "update"]
DELETE = "delete"

_MINUTE = 60_000_000
_HOUR = 3_600_000_000
_DAY = 86_400_000_000


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per edit id; repeated deliveries are identical rows, so any copy is kept."""
    return edits.dropDuplicates(["edit_id"])


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR)) * F.lit(_HOUR))


def with_watermark(distinct: DataFrame, earlier_high: int | None = None) -> DataFrame:
    """Add ``watermark``: greatest ``edited_at`` of edits received strictly earlier, less one hour.

    This is a running maximum in ``received_at`` order.  Each minute of
    delivery computes its own, and the maximum of all earlier minutes, from a
    table with one row per minute, is folded in.  The minute is a function of
    the row, so the result does not depend on how the feed is partitioned.
    ``earlier_high`` is the greatest ``edited_at`` of batches before this one, in microseconds.
    """
    marked = distinct.withColumns({
        "_recv": F.unix_micros("received_at"),
        "_ev": F.unix_micros("edited_at"),
        "_minute": F.floor(F.unix_micros("received_at") / F.lit(_MINUTE)),
    })
    before = Window.partitionBy("_minute").orderBy("_recv").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = marked.groupBy("_minute").agg(F.max("_ev").alias("_top")).select("_minute", F.max("_top").over(earlier).alias("_prior"))
    joined = marked.withColumn("_local", F.max("_ev").over(before)).join(minutes, "_minute")
    high = F.greatest("_local", "_prior", F.lit(earlier_high).cast("long"))
    return joined.withColumn(
        "watermark", F.when(high.isNotNull(), F.timestamp_micros(high - F.lit(LATENESS_MICROS)))
    ).drop("_minute", "_recv", "_ev", "_local", "_prior")


def late_edits(edits: DataFrame) -> DataFrame:
    """Distinct edits whose event time is behind the watermark when they arrive."""
    marked = with_watermark(
        distinct_edits(edits).select("edit_id", "code", "edited_at", "received_at")
    )
    return marked.filter(F.col("edited_at") < F.col("watermark")).select(
        "edit_id", "code", "edited_at", "received_at", "watermark"
    )


def on_time_edits(edits: DataFrame, earlier_high: int | None = None) -> DataFrame:
    """Distinct edits that are not late."""
    marked = with_watermark(distinct_edits(edits), earlier_high)
    return marked.filter(
        F.col("watermark").isNull() | (F.col("edited_at") >= F.col("watermark"))
    ).drop("watermark")


def edit_counts_hourly(edits: DataFrame, earlier_high: int | None = None) -> DataFrame:
    """Edits per UTC event-time hour and action, late edits dropped."""
    ok = on_time_edits(edits.select("edit_id", "action", "edited_at", "received_at"), earlier_high)
    return ok.groupBy(utc_hour(F.col("edited_at")).alias("window_start"), "action").agg(
        F.count("*").alias("edit_count")
    )


def editor_activity(edits: DataFrame) -> DataFrame:
    """Distinct edits, products, first and last edit per editor (null editor is a group)."""
    d = distinct_edits(edits.select("edit_id", "editor", "code", "edited_at"))
    return d.groupBy("editor").agg(
        F.count("*").alias("edit_count"),
        F.count_distinct("code").alias("product_count"),
        F.min("edited_at").alias("first_edit_at"),
        F.max("edited_at").alias("last_edit_at"),
    )


def edit_daily_stats(edits: DataFrame) -> DataFrame:
    """Daily edit volume per source, with distinct products, editors and deletes."""
    d = distinct_edits(edits.select("edit_id", "code", "editor", "source", "action", "edited_at"))
    return d.groupBy(utc_day(F.col("edited_at")).alias("day"), "source").agg(
        F.count("*").alias("edit_count"),
        F.count_distinct("code").alias("product_count"),
        F.count_distinct("editor").alias("editor_count"),
        F.count_if(F.col("action") == DELETE).alias("delete_count"),
    )


def most_edited_products(edits: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most edited codes with their distinct editors, ranked."""
    d = distinct_edits(edits.select("edit_id", "code", "editor"))
    per_code = d.groupBy("code").agg(
        F.count("*").alias("edit_count"), F.count_distinct("editor").alias("editor_count")
    )
    # A top-n sort: per-partition top rows, then one merge of at most
    # top x partitions rows.
    best = per_code.orderBy(F.desc("edit_count"), "code").limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("edit_count"), "code")).cast("int")
    )
    return ranked.select("code", "edit_count", "editor_count", "rank")


def deleted_products(edits: DataFrame) -> DataFrame:
    """Codes whose latest (edited_at, edit_id) edit is a delete."""
    latest = edits.groupBy("code").agg(
        F.max_by(
            F.struct("action", "edited_at", "editor", "edit_id"),
            F.struct("edited_at", "edit_id"),
        ).alias("_last")
    )
    return latest.filter(F.col("_last.action") == DELETE).select(
        "code",
        F.col("_last.edited_at").alias("deleted_at"),
        F.col("_last.editor").alias("deleted_by"),
        F.col("_last.edit_id").alias("edit_id"),
    )


def parse_payloads(edits: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``payload_reason`` (null when a write edit's payload loads).

    A missing payload gives ``missing``; otherwise the reasons of the export
    quarantine apply, except that a null id is accepted because the edit's
    code supplies it.
    """
    parsed = D.with_document(edits, "payload")
    reason = F.when(F.col("payload").isNull(), F.lit("missing")).otherwise(
        D.reject_reason(F.col("payload"), F.col("_doc"), check_id=False)
    )
    return parsed.withColumn("payload_reason", F.when(F.col("action").isin(WRITE_ACTIONS), reason))


def edit_payload_rejects(edits: DataFrame) -> DataFrame:
    """Create and update edits whose payload is missing or cannot load, with the reason."""
    d = distinct_edits(edits.filter(F.col("action").isin(WRITE_ACTIONS)))
    parsed = parse_payloads(d)
    return D.keep_rows(parsed, F.col("payload_reason").isNotNull()).select(
        "edit_id", "code", F.col("payload_reason").alias("reason")
    )


def effective_edits(edits: DataFrame) -> DataFrame:
    """Deletes, and writes whose payload loads, with the payload as raw columns.

    Columns: ``code``, ``edit_id``, ``edited_at``, ``action``, ``editor`` and a
    ``_row`` struct of the 23 raw columns (id set to the code; null for deletes).
    Repeated deliveries are not removed here: they are identical, so every
    reduction over this frame is unaffected by them.
    """
    parsed = parse_payloads(edits)
    ok = D.keep_rows(
        parsed,
        (F.col("action") == DELETE)
        | (F.col("action").isin(WRITE_ACTIONS) & F.col("payload_reason").isNull()),
    )
    cols = D.raw_columns(F.col("_doc"))
    cols[0] = F.col("code").alias("id")
    row = F.when(F.col("action") != DELETE, F.struct(*cols))
    return ok.select("code", "edit_id", "edited_at", "action", "editor", row.alias("_row"))


def start_rows(dump: DataFrame) -> DataFrame:
    """The product table before any edit: latest export line per non-empty id."""
    latest = latest_products(dump)
    return latest.select(
        F.col("id").alias("code"),
        F.struct(*[F.col(c) for c in RAW_FIELDS]).alias("_row"),
        # Seconds outside the years 1 to 9999 are no time.
        F.when(F.col("_modified").between(-62135596800, 253402300799), F.timestamp_seconds("_modified")).alias("_version_at"),
    )


def _version_order(edited: int, at: Column, number: str) -> Column:
    return F.struct(F.lit(edited).alias("edited"), at.alias("at"), F.col(number).alias("number")).alias("order")


def edit_versions(edits: DataFrame) -> DataFrame:
    """The states that deletes and loadable writes give to barcodes, as in ``product_versions``."""
    writes = F.col("action").isin(WRITE_ACTIONS) & F.col("payload_reason").isNull()
    loaded = D.keep_rows(parse_payloads(edits), (F.col("action") == DELETE) | writes)
    return loaded.select("code", _version_order(1, F.unix_micros("edited_at"), "edit_id"), (F.col("action") == DELETE).alias("deleted"), F.col("payload").alias("text"))


def product_versions(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Every state that a barcode was given, as (code, order, deleted, text) with the document still as text.

    ``order`` tells which state is the latest: any edit beats the export;
    among edits (edited_at, edit_id) decides, among export lines
    (last_modified_t, line_no).  Repeated deliveries give equal rows.
    """
    lines = D.keep_rows(parse_lines(dump), F.col("reason").isNull())
    modified = F.coalesce(modified_seconds(F.col("_doc")), F.lit(-(2**63)))
    start = lines.select(D.raw_columns(F.col("_doc"))[0].alias("code"), _version_order(0, modified, "line_no"), F.lit(False).alias("deleted"), F.col("line").alias("text"))
    return start.filter("code != ''").unionByName(edit_versions(edits))


def latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """The latest of ``product_versions`` for each barcode and value of the other ``keys``.

    ``max_by`` is combined in every task before the shuffle, so hot barcodes
    and repeated deliveries add no skew, and documents are still plain text.
    """
    latest = versions.groupBy("code", *keys).agg(F.max_by(F.struct("order", "deleted", "text"), "order").alias("_v"))
    return latest.select("code", *keys, "_v.*")


def apply_product_edits(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """The product table after every edit: one row per barcode present at the end.

    Only the winning document of each barcode is turned into columns.
    """
    alive = latest_versions(product_versions(dump, edits)).filter(~F.col("deleted"))
    at = F.col("order.at")
    # Seconds outside the years 1 to 9999 are no time.
    seconds = F.when(at.between(-62135596800, 253402300799), F.timestamp_seconds(at))
    version_at = F.when(F.col("order.edited") == 1, F.timestamp_micros(at)).otherwise(seconds)
    parsed = D.with_document(alive, "text")
    return parsed.select(F.col("code").alias("id"), *D.raw_columns(F.col("_doc"))[1:], version_at.alias("version_at"))


def grade_history(edits: DataFrame) -> DataFrame:
    """Validity intervals of each product's grade from the feed.

    A write sets the grade from its payload; a delete ends the current
    version; equal consecutive grades (null equal to null) form one version.
    """
    parsed = parse_payloads(distinct_edits(edits))
    ok = D.keep_rows(
        parsed,
        (F.col("action") == DELETE)
        | (F.col("action").isin(WRITE_ACTIONS) & F.col("payload_reason").isNull()),
    )
    grade = resolve_grade(
        F.try_variant_get("_doc", "$.nutriscore_grade", "string"),
        F.try_variant_get("_doc", "$.nutrition_grade_fr", "string"),
    )
    rows = ok.select(
        "code",
        "edit_id",
        "edited_at",
        (F.col("action") == DELETE).alias("_del"),
        F.when(F.col("action") != DELETE, grade).alias("_grade"),
    )
    # Neighbours are looked up twice; the feed is parsed once.
    rows = store_and_read_back(rows, work_dir(edits.sparkSession, "grade_steps"))
    rows = with_neighbour(
        rows, "code", "edited_at", "edit_id", F.struct("_del", "_grade"), "_prev"
    )
    starts = ~F.col("_del") & (
        F.col("_prev").isNull()
        | F.col("_prev._del")
        | ~F.col("_prev._grade").eqNullSafe(F.col("_grade"))
    )
    bounds = rows.withColumn("_start", starts).filter(F.col("_start") | F.col("_del"))
    bounds = with_neighbour(
        bounds, "code", "edited_at", "edit_id", F.struct("edited_at"), "_next", direction="next"
    )
    return bounds.filter(F.col("_start")).select(
        "code",
        F.col("edited_at").alias("valid_from"),
        F.col("_next.edited_at").alias("valid_to"),
        F.col("_grade").alias("nutriscore"),
    )


def _field_texts(row: Column) -> Column:
    """The 23 raw fields of a row struct as JSON text values (null row gives null)."""
    return F.when(
        row.isNotNull(),
        F.struct(*[F.to_json(F.array(row[c])).alias(c) for c in RAW_FIELDS]),
    )


def field_changes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Audit log: for every effective edit, each raw field whose value it changed.

    The state before an edit is the previous effective edit of the barcode,
    or its export row for the first one; a delete changes every field to
    null and a write after a delete starts from nothing.  Values are JSON
    text (``[value]`` arrays, so strings keep their quotes).
    """
    start = start_rows(dump).select(
        "code",
        F.lit(None).cast("long").alias("edit_id"),
        F.lit("0001-01-01 00:00:00").cast("timestamp").alias("edited_at"),
        F.lit("export").alias("action"),
        F.lit(None).cast("string").alias("editor"),
        _field_texts(F.col("_row")).alias("_fields"),
    )
    changes = effective_edits(distinct_edits(edits)).select(
        "code", "edit_id", "edited_at", "action", "editor", _field_texts(F.col("_row")).alias("_fields")
    )
    seq = start.unionByName(changes).withColumn("_edit_order", F.coalesce("edit_id", F.lit(-1)))
    seq = store_and_read_back(seq, work_dir(edits.sparkSession, "field_changes"))
    seq = with_neighbour(
        seq, "code", "edited_at", "_edit_order", F.struct(F.col("_fields").alias("f")), "_before"
    )
    seq = seq.filter(F.col("edit_id").isNotNull())
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col("_before.f")[c].alias("old_value"),
                F.col("_fields")[c].alias("new_value"),
            )
            for c in RAW_FIELDS
        ]
    )
    changed = seq.select(
        "edit_id",
        "code",
        "edited_at",
        "action",
        "editor",
        F.explode(F.filter(diffs, lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))).alias("_d"),
    )
    return changed.select(
        "edit_id", "code", "edited_at", "action", "editor", "_d.field", "_d.old_value", "_d.new_value"
    )


# Reference SQL over a view named ``product_edits``, written for DuckDB.
EDITOR_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT ON (edit_id) * FROM product_edits)
SELECT editor, CAST(count(*) AS BIGINT) AS edit_count,
       CAST(count(DISTINCT code) AS BIGINT) AS product_count,
       min(edited_at) AS first_edit_at, max(edited_at) AS last_edit_at
FROM d GROUP BY editor
"""

MOST_EDITED_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT ON (edit_id) * FROM product_edits),
     c AS (SELECT code, CAST(count(*) AS BIGINT) AS edit_count,
                  CAST(count(DISTINCT editor) AS BIGINT) AS editor_count
           FROM d GROUP BY code)
SELECT code, edit_count, editor_count,
       CAST(row_number() OVER (ORDER BY edit_count DESC, code) AS INTEGER) AS rank
FROM c ORDER BY edit_count DESC, code LIMIT 20
"""

EDIT_DAILY_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (edit_id) * FROM product_edits)
SELECT CAST(timezone('UTC', edited_at) AS DATE) AS day, source,
       CAST(count(*) AS BIGINT) AS edit_count,
       CAST(count(DISTINCT code) AS BIGINT) AS product_count,
       CAST(count(DISTINCT editor) AS BIGINT) AS editor_count,
       CAST(count_if(action = 'delete') AS BIGINT) AS delete_count
FROM d GROUP BY 1, 2
"""

DELETED_PRODUCTS_SQL = """
WITH last AS (
  SELECT code, arg_max(struct_pack(action := action, edited_at := edited_at, editor := editor,
                                   edit_id := edit_id),
                       struct_pack(t := edited_at, e := edit_id)) AS l
  FROM product_edits GROUP BY code)
SELECT code, l.edited_at AS deleted_at, l.editor AS deleted_by, l.edit_id AS edit_id
FROM last WHERE l.action = 'delete'
"""
