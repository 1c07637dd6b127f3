"""Score texts for abuse by a learnt lexicon, misspellings included.

The lexicon is a trie.  Its intersection with the Levenshtein automata of all
its terms accepts every word within the allowed number of edits of a term; the
intersection is built state by state as words need it, so a word costs one
step for each character up to the first that no term allows.  What stands
around a match decides how much it counts: a quoted term weighs less than
terms that pile up in direct speech.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.additive_model import AdditiveModel
from nutrilake.llm.words import slices
from nutrilake.session import checkpoint_base

HELD_OUT_FOLD, FOLDS = 2, 4
ACCEPTED = 0.3
# Labelled rows that lexicon and model are learnt from, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 60_000
# A term must be so much more frequent in abusive texts.
LEAST_RATIO = 8.0
WINDOW = 10
REMEMBERED = 500_000
MOST_STATES = 50_000
WORD = r"[^\s.,;:!?()\"'|…«»“”„]+"
# Opening quotation marks and what closes them; a straight mark opens before a word and closes after one.
QUOTES = {"“": "”", "«": "»", "„": "“", '"': '"'}
QUOTE = re.compile("|".join(sorted({*QUOTES, *QUOTES.values()})))
FEATURES = ["exact", "misspelt", "quoted", "closest_cluster", "share", "words"]


def allowed_edits(term: str) -> int:
    """Edits that leave a term recognisable."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon(dict):
    """For each word: -1 without a match, else the least number of edits to a term."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.edits, self.most = [-1], [-1]
        for term in terms:
            node, path = 0, [0]
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.edits.append(-1)
                    self.most.append(-1)
                node = self.children[node][letter]
                path.append(node)
            self.edits[node] = allowed_edits(term)
            for n in path:
                self.most[n] = max(self.most[n], self.edits[node])
        self._forget()

    def _forget(self) -> None:
        """Start anew with the first state: the least number of edits with which each trie node is reached."""
        start = self._close({0: 0})
        self.states, self.numbers = [start], {frozenset(start.items()): 0}
        self.steps: list[dict[str, int]] = [{}]

    def _close(self, nodes: dict[int, int]) -> dict[int, int]:
        """Add the nodes reached by leaving out letters, and drop those beyond what their terms allow."""
        waiting = list(nodes.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits < self.most[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        return {n: e for n, e in nodes.items() if e <= self.most[n]}

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            after[node] = min(after.get(node, 99), edits + 1)
            for own, child in self.children[node].items():
                after[child] = min(after.get(child, 99), edits + (own != letter))
        after = self._close(after)
        key = frozenset(after.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states) if after else -1
            if after:
                self.states.append(after)
                self.steps.append({})
        self.steps[state][letter] = self.numbers[key]
        return self.numbers[key]

    def __missing__(self, word: str) -> int:
        if len(self.states) > MOST_STATES:
            self._forget()
        state = 0
        for letter in word:
            known = self.steps[state]
            state = known[letter] if letter in known else self._step(state, letter)
            if state < 0:
                break
        found = min((e for n, e in self.states[state].items() if e <= self.edits[n]), default=-1) if state >= 0 else -1
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def quotations(text: str) -> list[tuple[int, int]]:
    """The quoted stretches of a text in order, however long; marks without a partner quote nothing."""
    opened: dict[str, int] = {}
    found = []
    for mark in QUOTE.finditer(text):
        at, sign = mark.start(), mark.group()
        if sign in opened and not (sign == '"' and text[at + 1 : at + 2].isalnum()):
            found.append((opened.pop(sign), at))
        elif sign in QUOTES and not (sign == '"' and text[at - 1 : at].isalnum()):
            opened[QUOTES[sign]] = at
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def abuse_features(text: str, lexicon: Lexicon) -> list[float]:
    """FEATURES of one text."""
    words = re.findall(WORD, text.lower())
    matches = [i for i, w in enumerate(words) if lexicon[w] >= 0]
    if not matches:
        return [0.0, 0.0, 0.0, 0.0, 0.0, np.log1p(len(words))]
    lower = text.lower()
    quotes = quotations(lower)
    at = [m.start() for m in re.finditer(WORD, lower)] if quotes else []
    weights, exact, misspelt, quoted = [], 0, 0, 0
    for i in matches:
        inside = bisect(quotes, (at[i], len(text))) if quotes else 0
        if inside and at[i] < quotes[inside - 1][1]:
            quoted += 1
            weights.append(0.2)
        else:
            direct = lexicon[words[i]] == 0
            exact, misspelt = exact + direct, misspelt + (not direct)
            weights.append(1.0 if direct else 0.6)
    # The heaviest run of words around any match.
    total, first, closest = 0.0, 0, 0.0
    for k, i in enumerate(matches):
        total += weights[k]
        while matches[first] < i - WINDOW:
            total -= weights[first]
            first += 1
        closest = max(closest, total)
    return [float(exact), float(misspelt), float(quoted), closest, sum(weights) / len(words), np.log1p(len(words))]


def learn_terms(texts: DataFrame) -> list[str]:
    """Words that mark the rows with toxic = 1 among ``texts`` (text, toxic).

    A word counts once for each different word before it, so that copies of one text do not make its words look typical.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    seen = texts.select("toxic", words.alias("words")).select("toxic", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
    seen = seen.select("toxic", F.col("w.words").alias("word"), F.xxhash64("w.before").alias("before")).distinct()
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).checkpoint()
    all_t, all_c, words_seen = (float(x or 0) for x in counts.agg(F.sum("t"), F.sum("c"), F.count("*")).first())
    if not all_t or not all_c:
        return []
    t, c = F.col("t"), F.col("c")
    share = all_t / (all_t + all_c)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (part(t, (t + c) * share) + part(c, (t + c) * (1 - share)))
    # Among n words, chance alone gives about one a log-likelihood ratio of 2 ln n.
    typical = (evidence >= 2 * np.log(words_seen)) & (t / all_t >= LEAST_RATIO * c / all_c)
    return [r.word for r in counts.filter("t > 1").filter(typical).orderBy("word").collect()]


def _features(rows: DataFrame, terms: list[str], column: T.StructField, make) -> DataFrame:
    """``rows`` with one more column, made of the feature rows of its texts."""
    names, shared = rows.columns, rows.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                values = np.array([abuse_features(t or "", lexicon) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, make(values)], [*names, column.name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, column]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = TRAINING_ROWS) -> tuple[list[str], AdditiveModel]:
    """Learn lexicon and model from up to ``most_rows`` documents whose label ``toxic`` is 0 or 1 and for which ``usable`` holds."""
    checkpoint_base(documents.sparkSession)
    known = labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
    if usable is not None:
        known = known.filter(usable)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, 0.98 * most_rows / max(1, known.count())))
    # At most most_rows ids and labels: small enough to send to the texts, which then stay where they are.
    sample = F.broadcast(known.filter(chosen).limit(most_rows))
    texts = documents.select("doc_id", "text").filter(chosen).join(sample, "doc_id").select("doc_id", "text", "toxic")
    terms = learn_terms(texts)
    rows = _features(texts, terms, T.StructField("features", T.ArrayType(T.DoubleType())), lambda v: pa.array(list(v), pa.list_(pa.float64())))
    rows = rows.select("doc_id", "features", "toxic").orderBy("doc_id").limit(most_rows).toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return terms, AdditiveModel.fit(x, rows["toxic"].to_numpy(np.float64))


def score_toxicity(documents: DataFrame, terms: list[str], model: AdditiveModel) -> DataFrame:
    """``documents`` with score, the probability of abuse; null texts count as empty. An input column ``score`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return _features(documents.drop("score"), terms, T.StructField("score", T.DoubleType()), lambda v: pa.array(shared.value.score(v), pa.float64()))


def held_out(fold: int = HELD_OUT_FOLD, folds: int = FOLDS) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abuse score of each document, learnt from the labels that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    terms, model = fit_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out())
    scored = score_toxicity(documents, terms, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
