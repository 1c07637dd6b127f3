import numpy as np

from nutrilake.llm.additive_model import AdditiveModel
from nutrilake.llm.quality import FEATURES, fit_quality, held_out, score_quality, text_features
from tests.llm.conftest import ODD_TEXTS
import pyarrow as pa


def test_model_learns_an_interaction():
    r = np.random.default_rng(0)
    x = r.normal(size=(6000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    model = AdditiveModel.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.9


def test_held_out_accuracy(spark, texts):
    good = texts(200, 40, seed=1)
    junk = [" ".join(w.upper() + "!!" for w in t.split()) for t in texts(60, 40, seed=2)]
    bodies = [t for pair in zip(good, junk * 4) for t in pair] + ODD_TEXTS
    documents = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(bodies)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    scored = score_quality(documents, fit_quality(documents, labels, ~held_out())).withColumn("held_out", held_out()).collect()
    assert len(scored) == len(bodies) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if r.held_out and r.doc_id < 400 and len((bodies[r.doc_id] or "").split()) > 3)


def test_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(documents, model).collect()] == [0.5, 0.5]


def test_features_of_odd_texts():
    values = text_features(pa.array(ODD_TEXTS, pa.string()))
    assert values.shape == (len(ODD_TEXTS), len(FEATURES)) and np.isfinite(values).all()
    assert text_features(pa.array([], pa.string())).shape == (0, len(FEATURES))
