"""Predict the nutrition grade of ungraded products from their nutrients and additives."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.operators.clustering import feature_stats
from nutrilake.schemas import FEATURES, GRADES

# Weight of the squared coefficients; MLlib halves it.
PENALTY = 0.01


def predict_missing_grades(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """The most probable grade of every ungraded feature row, with its probability.

    A multinomial logistic regression learns from the graded rows, on
    logarithms of the features in units of their deviation.  With
    ``model_path`` the fitted pipeline is stored there, replacing an earlier
    one.  If only one grade occurs it is certain and nothing is fitted;
    without any grade both columns are null.
    """
    graded = features.filter(F.col("nutriscore").isin(GRADES))
    missing = features.filter(~F.coalesce(F.col("nutriscore").isin(GRADES), F.lit(False)))
    grades = sorted(r[0] for r in graded.select("nutriscore").distinct().collect())
    if len(grades) < 2:
        grade = F.lit(grades[0] if grades else None).cast("string")
        return missing.select(
            "id", "product_name", grade.alias("predicted_grade"), F.when(grade.isNotNull(), F.lit(1.0)).alias("probability")
        )

    log = {f: f"ln(1 + greatest(CAST({f} AS DOUBLE), 0D))" for f in FEATURES}
    stats = feature_stats(graded.select(*[F.expr(sql).alias(f) for f, sql in log.items()]))
    scaled = [f"({log[f]} - {mean!r}D) / {sd!r}D AS _{f}" if sd > 0 else f"0D AS _{f}" for f, (mean, sd) in stats.items()]
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_x"),
        LogisticRegression(
            featuresCol="_x", labelCol="_grade", probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_best",
            family="multinomial", regParam=PENALTY, standardization=False, maxIter=1000, tol=1e-10,
        ),
    ])
    names = F.array(*[F.lit(g) for g in grades])
    model = pipeline.fit(graded.withColumn("_grade", (F.array_position(names, F.col("nutriscore")) - 1).cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    best = F.col("_best").cast("int")
    return model.transform(missing).select(
        "id", "product_name", names[best].alias("predicted_grade"), vector_to_array("_p")[best].alias("probability")
    )
