"""Named queries over a folder of stored catalogue tables.

Each function takes a session and the folder holding the tables
(``food_dump``, ``product_edits``, ``raw_products``, ``processed_products``
and ``model_centroids``, one Parquet table each) and returns the query's
DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators import enrich as E
from nutrilake.operators import ingest as I
from nutrilake.operators import alternatives as H
from nutrilake.operators import approx as A
from nutrilake.operators import clustering as K
from nutrilake.operators import edits as X
from nutrilake.operators import grade_model as G
from nutrilake.operators import nutrition as N
from nutrilake.operators import profiles as P
from nutrilake.operators import reports as R
from nutrilake.operators import sampling as S
from nutrilake.operators import trends as T
from nutrilake.plans import jobs as J
from nutrilake.session import work_dir
from nutrilake.sources.dump import read_dump, read_edits, read_table
from nutrilake.sources.tables import materialize, read_stored, store_and_read_back, write_stored


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_products")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_products")


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dump(spark, f"{tables_dir.rstrip('/')}/food_dump.parquet")


# Reports over the processed table.
def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.grade_distribution(_processed(spark, tables_dir))


def ultra_processed_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.ultra_processed_by_category(_processed(spark, tables_dir))


def additive_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.additive_frequency(_processed(spark, tables_dir))


def organic_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.organic_comparison(_processed(spark, tables_dir))


def category_nutrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_nutrition(_processed(spark, tables_dir))


def brand_grade_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.brand_grade_profile(_processed(spark, tables_dir))


def additive_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.additive_by_grade(_processed(spark, tables_dir))


# Enrichment rules over the raw table.
def enrich_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_products(_raw(spark, tables_dir))


def product_health_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.product_health_scores(_raw(spark, tables_dir))


def product_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.product_nutrients(_raw(spark, tables_dir))


def clean_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.clean_product_names(_raw(spark, tables_dir))


def health_score_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.health_score_legacy(_raw(spark, tables_dir))


def raw_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.raw_ingredients(_raw(spark, tables_dir))


def processed_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.processed_consistency(_processed(spark, tables_dir))


# Ingest and profiles of the export.
def ingest_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.ingest_dump(_dump(spark, tables_dir))


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_rejects(_dump(spark, tables_dir))


def dump_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_ingredients(_dump(spark, tables_dir))


def dump_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_nutrients(_dump(spark, tables_dir))


def dump_key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_key_presence(_dump(spark, tables_dir))


def dump_extra_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_extra_keys(_dump(spark, tables_dir))


def dump_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_duplicate_ids(_dump(spark, tables_dir))


def dump_latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dump_latest_products(_dump(spark, tables_dir))


def ingest_limit(spark: SparkSession, tables_dir: str, size: int = 0, cap: int = 1000) -> DataFrame:
    """Raw rows of the first ``size``/``cap`` export lines (defaults: the first 1000)."""
    return I.ingest_limit(_dump(spark, tables_dir), size, cap)


def ingest_and_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_products(I.ingest_dump(_dump(spark, tables_dir)))


def report_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.grade_distribution(E.enrich_products(I.ingest_dump(_dump(spark, tables_dir))))


# Clustering.
def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.ml_features(_processed(spark, tables_dir))


def _centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_centroids")


def ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def kmeans_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kmeans_predict(_features(spark, tables_dir), _centroids(spark, tables_dir))


def kmeans_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kmeans_evaluate(_features(spark, tables_dir), _centroids(spark, tables_dir))


def centroid_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.centroid_profile(_centroids(spark, tables_dir))


def product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    assigned = K.product_clusters(_features(spark, tables_dir), _centroids(spark, tables_dir))
    return store_and_read_back(assigned, work_dir(spark, "product_clusters"))


def cluster_vs_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.cluster_vs_grade(K.product_clusters(_features(spark, tables_dir), _centroids(spark, tables_dir)))


def cluster_member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.cluster_member_profile(_features(spark, tables_dir), _centroids(spark, tables_dir))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "kmeans_fit")
    return store_and_read_back(K.kmeans_fit(_features(spark, tables_dir), model_path=f"{out}/model"), f"{out}/centroids")


def predict_missing_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.predict_missing_grades(_features(spark, tables_dir), work_dir(spark, "grade_model"))


def score_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = tables_dir.rstrip("/")
    out = J.score_products_job(spark, f"{base}/processed_products.parquet", f"{base}/food_dump.parquet", work_dir(spark, "score_new_products"))
    return read_stored(spark, out["comparison"])


def select_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = J.choose_clusters_job(spark, f"{tables_dir.rstrip('/')}/raw_products.parquet", work_dir(spark, "select_cluster_count"))
    return read_stored(spark, out["comparison"])


# Profiles.
def describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numbers(_processed(spark, tables_dir))


def implausible_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.implausible_nutrients(_raw(spark, tables_dir))


def nutrition_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_read_back(N.nutrition_cube(_processed(spark, tables_dir)), work_dir(spark, "nutrition_cube"))


def repair_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_and_read_back(N.repair_nutrients(_raw(spark, tables_dir)), work_dir(spark, "repaired_nutrients"))


def healthier_alternatives(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return H.healthier_alternatives(_processed(spark, tables_dir), k)


def ingredient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingredient_profile(_processed(spark, tables_dir))


def additive_mixtures(spark: SparkSession, tables_dir: str, min_share: float = 0.01, min_count: int = 10) -> DataFrame:
    return P.additive_mixtures(_processed(spark, tables_dir), min_share, min_count)


# Change feed.
def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_edits(spark, f"{tables_dir.rstrip('/')}/product_edits.parquet")


def dedupe_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.distinct_edits(_edits(spark, tables_dir))


def late_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.late_edits(_edits(spark, tables_dir))


def editor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.editor_activity(_edits(spark, tables_dir))


def edit_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.edit_daily_stats(_edits(spark, tables_dir))


def most_edited_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.most_edited_products(_edits(spark, tables_dir))


def deleted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.deleted_products(_edits(spark, tables_dir))


def edit_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.edit_payload_rejects(_edits(spark, tables_dir))


def grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.grade_history(_edits(spark, tables_dir))


def apply_product_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current product table, stored beside the quarantined edits and read back."""
    out, edits = work_dir(spark, "apply_product_edits"), _edits(spark, tables_dir)
    write_stored(X.edit_payload_rejects(edits), f"{out}/quarantined_edits")
    return store_and_read_back(X.apply_product_edits(_dump(spark, tables_dir), edits), f"{out}/products")


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.field_changes(_dump(spark, tables_dir), _edits(spark, tables_dir))


def update_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = tables_dir.rstrip("/")
    out = J.update_products_job(spark, f"{base}/food_dump.parquet", f"{base}/product_edits.parquet", work_dir(spark, "update_product_table"))
    return read_stored(spark, out["daily_balance"])


def nutrition_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    trends = T.nutrition_trends(_dump(spark, tables_dir), _edits(spark, tables_dir))
    return store_and_read_back(trends, work_dir(spark, "nutrition_trends"))


def nutrition_trend_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.nutrition_trend_causes(_dump(spark, tables_dir), _edits(spark, tables_dir))


# Approximate aggregates and sampling.
def approx_additive_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_additive_frequency(_processed(spark, tables_dir))


def approx_distinct_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_products_by_category(_processed(spark, tables_dir))


def approx_nutrient_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_nutrient_quantiles(_processed(spark, tables_dir))


def approx_top_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_editors(_edits(spark, tables_dir))


def approx_daily_active_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_daily_active_editors(_edits(spark, tables_dir))


def sample_products_by_grade(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    return S.sample_by_stratum(_processed(spark, tables_dir), "nutriscore", k, seed)


# Jobs that store tables; each run writes under a new folder of the
# session's checkpoint base and returns what it stored, read back.
def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = J.report_tables_job(spark, f"{tables_dir.rstrip('/')}/processed_products.parquet", work_dir(spark, "report_tables"))
    return J.stored_row_counts(spark, targets)


def train_product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = J.train_job(spark, f"{tables_dir.rstrip('/')}/processed_products.parquet", work_dir(spark, "train_product_clusters"))
    return read_stored(spark, targets["product_clusters"])


def refresh_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = J.refresh_catalogue_job(spark, f"{tables_dir.rstrip('/')}/food_dump.parquet", work_dir(spark, "refresh_catalogue"))
    return J.stored_row_counts(spark, result["tables"])


def materialize_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "materialize_report")
    return materialize(grade_distribution(spark, tables_dir), "grade_distribution_report", path)


def store_processed_table(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    target = work_dir(spark, "store_processed_table")
    return store_and_read_back(_processed(spark, tables_dir), target, mode)
