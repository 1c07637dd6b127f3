"""Text quality classifier: an additive model over counts that one pass over a text gives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.additive_model import AdditiveModel
from nutrilake.llm.words import WHITE_SPACE, Words, slices, windows

# Labelled rows that the model is fitted on, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 100_000
HELD_OUT_FOLD, FOLDS = 1, 3
ACCEPTED = 0.5

_BYTE = np.arange(256)
BYTE_CLASSES = {
    "upper_case": (_BYTE >= 65) & (_BYTE <= 90),
    "lower_case": (_BYTE >= 97) & (_BYTE <= 122),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "sentence_marks": np.isin(_BYTE, np.frombuffer(b".,;:'\"()-", np.uint8)),
    "stress_marks": np.isin(_BYTE, np.frombuffer(b"!?", np.uint8)),
    "line_breaks": _BYTE == 10,
    "not_ascii": _BYTE >= 128,
}
FEATURES = ["bytes", "words", "word_length", "distinct_words", "distinct_runs", "repeated_next", "marked_ends", "symbols", *BYTE_CLASSES]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _distinct(row: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])
    return np.bincount(row[new], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; null and empty texts give zeros."""
    words = Words(texts, WHITE_SPACE)
    hashes, row, n = words.hashes(), words.rows(), len(words.counts)
    size, count = np.maximum(np.diff(words.offsets), 1), np.maximum(words.counts, 1)
    start, runs = windows(words, hashes, 4)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    letter = BYTE_CLASSES["upper_case"] | BYTE_CLASSES["lower_case"] | BYTE_CLASSES["digits"] | BYTE_CLASSES["not_ascii"]
    plain = letter | BYTE_CLASSES["sentence_marks"] | BYTE_CLASSES["stress_marks"] | WHITE_SPACE
    run_row = row[start]
    columns = [
        np.log1p(np.diff(words.offsets)),
        np.log1p(words.counts),
        _sums(words.end - words.start, words.first) / count,
        _distinct(row, hashes, n) / count,
        _distinct(run_row, runs, n) / np.maximum(np.bincount(run_row, minlength=n), 1),
        _sums(again, words.first) / count,
        _sums(~letter[words.data[words.end - 1]], words.first) / count,
        _sums(~plain[words.data], words.offsets) / size,
        *(_sums(c[words.data], words.offsets) / size for c in BYTE_CLASSES.values()),
    ]
    return np.stack(columns, axis=1)


def _per_text(rows: DataFrame, column: T.StructField, make) -> DataFrame:
    """``rows`` with one more column, which ``make`` gives for an Arrow array of texts."""
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns, make(part.column("text"))], [*names, column.name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, column]))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on up to ``most_rows`` documents whose label ``quality`` is 0 or 1 and for which ``usable`` holds.

    The sample is chosen by a hash of doc_id and returned to the driver as
    numbers only, ``most_rows`` times the number of features.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    if usable is not None:
        known = known.filter(usable)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    chosen = place < int((1 << 20) * min(1.0, 0.98 * most_rows / max(1, known.count())))
    texts = documents.select("doc_id", "text").filter(chosen)
    values = _per_text(texts, T.StructField("features", T.ArrayType(T.DoubleType())), lambda t: pa.array(list(text_features(t)), pa.list_(pa.float64())))
    rows = values.drop("text").join(known.filter(chosen), "doc_id").orderBy("doc_id").limit(most_rows).select("features", "quality").toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return AdditiveModel.fit(x, rows["quality"].to_numpy(np.float64))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with score, the probability of good quality; null texts count as empty. An input column ``score`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return _per_text(documents.drop("score"), T.StructField("score", T.DoubleType()), lambda t: pa.array(shared.value.score(text_features(t)), pa.float64()))


def held_out(fold: int = HELD_OUT_FOLD, folds: int = FOLDS) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out())
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
