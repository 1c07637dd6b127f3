"""End-to-end jobs: each stage reads stored tables and writes stored tables.

Stages share nothing but stored tables, so any stage can be rerun alone and
a lost executor only costs the tasks it ran.  Targets containing a slash are
folders; other targets are catalog table names.  Counts come from
``Observation`` metrics collected during the writes, not from extra actions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nutrilake.operators import clustering as K
from nutrilake.operators import edits as X
from nutrilake.operators import enrich as E
from nutrilake.operators import ingest as I
from nutrilake.operators import nutrition as N
from nutrilake.operators import reports as R
from nutrilake.operators import trends as T
from nutrilake.sources.dump import read_dump, read_edits
from nutrilake.sources.tables import read_stored, write_stored

REPORTS = {
    "grade_distribution": R.grade_distribution,
    "ultra_processed_by_category": R.ultra_processed_by_category,
    "additive_frequency": R.additive_frequency,
    "organic_comparison": R.organic_comparison,
    "category_nutrition": R.category_nutrition,
}


class EmptyIngestError(RuntimeError):
    """Raised instead of replacing a table with zero rows."""


def _target(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "/" in base else f"{base}_{name}"


def ingest_job(
    spark: SparkSession,
    dump_path: str,
    raw_target: str,
    rejects_target: str | None = None,
    dump_format: str = "parquet",
    force: bool = False,
) -> dict:
    """Export lines to the raw table, quarantining rejected lines.

    Refuses to replace ``raw_target`` with zero rows unless ``force``.
    Returns the read, accepted and rejected line counts.
    """
    dump = read_dump(spark, dump_path, dump_format)
    obs = Observation("ingest")
    parsed = I.parse_lines(dump).observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    raw = I.to_raw(parsed)
    # An observation records its first action, which must be the write.
    if not force and I.to_raw(I.parse_lines(dump)).isEmpty():
        raise EmptyIngestError("no line of the export loads; not replacing the raw table")
    write_stored(raw, raw_target)
    counts = dict(obs.get)
    if rejects_target:
        rejects = I.dump_rejects(dump)
        write_stored(rejects, rejects_target)
    return counts


def ingest_jdbc_job(
    spark: SparkSession,
    dump_path: str,
    url: str,
    table: str,
    properties: dict | None = None,
    rejects_target: str | None = None,
    dump_format: str = "parquet",
    force: bool = False,
) -> dict:
    """Export lines to a schema-qualified JDBC table, replacing it; arrays as JSON text."""
    from nutrilake.sources.tables import write_jdbc

    dump = read_dump(spark, dump_path, dump_format)
    obs = Observation("ingest_jdbc")
    parsed = I.parse_lines(dump).observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    raw = I.to_raw(parsed)
    # An observation records its first action, which must be the write.
    if not force and I.to_raw(I.parse_lines(dump)).isEmpty():
        raise EmptyIngestError("no line of the export loads; not replacing the JDBC table")
    write_jdbc(raw, url, table, properties)
    if rejects_target:
        write_stored(I.dump_rejects(dump), rejects_target)
    return dict(obs.get)


def enrich_job(spark: SparkSession, raw_source: str, processed_target: str) -> dict:
    """Stored raw table to stored processed table; returns the input row count."""
    raw = read_stored(spark, raw_source)
    obs = Observation("enrich")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("input_rows"))
    write_stored(E.enrich_products(observed), processed_target)
    return dict(obs.get)


def ingest_and_enrich_job(spark: SparkSession, dump_path: str, out_dir: str, dump_format: str = "parquet") -> dict:
    """Export to raw to processed, each stored; returns the counts of both stages.

    The processed stage reads the stored raw table rather than fusing both
    stages into one plan, so every line is parsed once.
    """
    counts = ingest_job(
        spark, dump_path, _target(out_dir, "raw_products"), _target(out_dir, "rejects"), dump_format
    )
    counts.update(enrich_job(spark, _target(out_dir, "raw_products"), _target(out_dir, "processed_products")))
    return counts


def report_tables_job(spark: SparkSession, processed_source: str, out_dir: str) -> dict[str, str]:
    """Compute the five reports and store each as its own table."""
    processed = read_stored(spark, processed_source)
    targets = {}
    for name, report in REPORTS.items():
        targets[name] = _target(out_dir, name)
        write_stored(report(processed), targets[name])
    return targets


def train_job(spark: SparkSession, processed_source: str, out_dir: str, k: int = 5) -> dict[str, str]:
    """Features, model, centroids, metrics, centroid profile and assignments, all stored."""
    features_path = _target(out_dir, "features")
    write_stored(K.ml_features(read_stored(spark, processed_source)), features_path)
    features = read_stored(spark, features_path)
    model_path = _target(out_dir, "kmeans_model")
    model, centres = K.fit_kmeans(features, k=k)
    model.write().overwrite().save(model_path)
    centroids_path = _target(out_dir, "centroids")
    write_stored(K.centroids_frame(spark, centres), centroids_path)
    centroids = read_stored(spark, centroids_path)
    out = {"features": features_path, "model": model_path, "centroids": centroids_path}
    for name, frame in {
        "metrics": K.kmeans_evaluate(features, centroids),
        "centroid_profile": K.centroid_profile(centroids),
        "product_clusters": K.product_clusters(features, centroids),
    }.items():
        out[name] = _target(out_dir, name)
        write_stored(frame, out[name])
    return out


def score_products_job(spark: SparkSession, processed_source: str, dump_path: str, out_dir: str, k: int = 5) -> dict[str, str]:
    """Train and store the cluster model, then assign a new export's products with the stored model.

    Also stores the centroids, the assignments and a comparison of the training and the new products.
    """
    out = {name: _target(out_dir, name) for name in ["model", "centroids", "assignments", "comparison"]}
    trained = K.ml_features(read_stored(spark, processed_source))
    write_stored(K.kmeans_fit(trained, k=k, model_path=out["model"]), out["centroids"])
    model = PipelineModel.load(out["model"])
    new = K.ml_features(E.enrich_products(I.ingest_dump(read_dump(spark, dump_path))))
    write_stored(model.transform(new), out["assignments"])
    new = read_stored(spark, out["assignments"]).drop("centroid_id", "distance")
    write_stored(K.compare_populations(model, read_stored(spark, out["centroids"]), trained, new), out["comparison"])
    return out


def choose_clusters_job(spark: SparkSession, raw_source: str, out_dir: str) -> dict[str, str]:
    """Find how many clusters suit the catalogue; store the comparison, the best model and each product's cluster.

    Nutrients are repaired first, so that impossible values form no clusters of their own.
    """
    out = {name: _target(out_dir, name) for name in ["features", "comparison", "model", "assignments"]}
    write_stored(K.cluster_features(N.repair_nutrients(read_stored(spark, raw_source), keep=["additives_tags"])), out["features"])
    features = read_stored(spark, out["features"])
    comparison, model = K.compare_cluster_counts(features)
    write_stored(comparison, out["comparison"])
    if model is None:
        return {k: v for k, v in out.items() if k in ("features", "comparison")}
    model.write().overwrite().save(out["model"])
    write_stored(model.transform(features).select("id", F.col("centroid_id").alias("cluster"), "distance"), out["assignments"])
    return out


def update_products_job(spark: SparkSession, dump_path: str, edits_path: str, out_dir: str) -> dict[str, str]:
    """Apply the change feed: store current products, quarantined edits and the balance of each day.

    Every table is replaced, so a second run over the same input leaves the same tables.
    """
    out = {name: _target(out_dir, name) for name in ["products", "steps", "quarantined_edits", "daily_balance"]}
    dump, edits = read_dump(spark, dump_path), read_edits(spark, edits_path)
    write_stored(X.apply_product_edits(dump, edits), out["products"])
    write_stored(T.product_steps(dump, edits), out["steps"])
    steps = read_stored(spark, out["steps"])
    write_stored(steps.filter("reason IS NOT NULL"), out["quarantined_edits"])
    write_stored(T.daily_balance(steps), out["daily_balance"])
    return out


def refresh_catalogue_job(spark: SparkSession, dump_path: str, out_dir: str, dump_format: str = "parquet") -> dict:
    """Full refresh: export, raw, processed, reports, clustering and assignments."""
    counts = ingest_and_enrich_job(spark, dump_path, out_dir, dump_format)
    processed = _target(out_dir, "processed_products")
    targets = report_tables_job(spark, processed, out_dir)
    targets.update(train_job(spark, processed, out_dir))
    return {"counts": counts, "tables": targets}


def stored_row_counts(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """One row per stored table: its name and its number of rows, read back."""
    frames = [
        read_stored(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table"), "row_count"
        )
        for name, path in targets.items()
        if name != "model"
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
