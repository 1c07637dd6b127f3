"""Quality rules whose cutoffs come with a guarantee: few good documents are rejected by mistake.

Each rule rejects documents with too high a value, such as symbols for each
word.  For every language, labelled documents tell how many good ones a cutoff
would reject.  An exact binomial test admits a cutoff only if the true share
is below the limit with the required confidence, corrected for the number of
tests.  All of it is DataFrame expressions; texts are read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# In Java's patterns this is a run of anything but U+0020 and U+0009 to U+000D.
WORD = r"\S+"
CHARACTERS = {"n_symbols": r"[#*$%&|<>]", "n_capitals": "[A-Z]"}
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
RUN = 3

# Share of good documents of one language that all rules together may reject, and the chance that any language exceeds it.
MOST_FALSE_REJECTIONS = 0.05
MOST_RISK = 0.05
# Rules: the value that may not be too high, and the cutoffs tried, from strict to lenient.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0]),
    "repeats": ("n_repeat_words / n_words", [0.05, 0.1, 0.15, 0.2, 0.3, 0.4]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.05, 0.1, 0.2, 0.3, 0.5, 0.7]),
    "long_words": ("word_chars / n_words", [7.0, 8.0, 9.0, 10.0, 12.0, 15.0]),
    "capitals": ("n_capitals / word_chars", [0.05, 0.1, 0.2, 0.3, 0.5, 0.7]),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
# Cutoffs of so many languages are small enough to send to every task; more meet the documents in an ordinary join.
BROADCAST_LANGUAGES = 50_000


def text_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang) and COUNTS of each text; null texts count as empty.

    Repeated runs of words are found by sorting a text's runs by their hash:
    equal ones become neighbours.  Steps that later ones refer to several
    times are columns of their own, so each is computed once.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    plain = split.select(
        "doc_id", "lang",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        *[F.regexp_count("text", F.lit(found)).alias(name) for name, found in CHARACTERS.items()],
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
    )
    starts = F.when(F.size("words") >= RUN, F.sequence(F.lit(0), F.size("words") - RUN)).otherwise(F.array().cast("array<int>"))
    hashed = plain.select("*", starts.alias("at"), F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(RUN)])).alias("run"))
    # Most texts repeat no run and need no sorting.
    ordered = hashed.withColumn("runs", F.when(F.size(F.array_distinct("run")) < F.size("run"), F.sort_array(F.arrays_zip("run", "at"))))
    same = lambda run, i: run["run"] == F.get("runs", i)["run"]
    repeated = ordered.withColumn("at", F.filter("runs", lambda run, i: same(run, i - 1) | same(run, i + 1))["at"])
    # Words covered by the runs, each once: a run adds what lies beyond the end of the one before.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(F.sort_array("at"), start, lambda seen, at: F.struct((at + RUN).alias("end"), (seen["n"] + at + RUN - F.greatest(seen["end"], at)).alias("n")))["n"]
    counted = repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
    return counted.select("doc_id", "lang", *[F.col(c).cast("long").alias(c) for c in COUNTS])


def base_failed() -> Column:
    """Too few words, or over half of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series eight steps further on, where its error is below 1e-11."""
    x = n.cast("double") + 9
    steps = sum((F.log(n + i) for i in range(2, 9)), F.log(n + 1))
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5)) - 1 / (1680 * F.pow(x, 7))
    return series - steps


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """Exact binomial probability of ``k`` or fewer hits among ``n`` at the given rate; 1 when ``k`` exceeds the expected number.

    Terms are added from the greatest, ``k``, downwards until they no longer count.
    """
    greatest = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    steps = F.least(k, F.ceil(12 * F.sqrt(k)) + 40)
    odds = (1 - rate) / rate
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(seen: Column, j: Column) -> Column:
        term = seen["term"] * (k - j + 1) / (n - k + j) * odds
        return F.struct(term.alias("term"), (seen["sum"] + term).alias("sum"))

    total = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), steps.cast("long"))).otherwise(F.array().cast("array<long>")), start, add)["sum"]
    return F.when(k > n * rate, 1.0).otherwise(F.least(F.lit(1.0), greatest * total))


def choose_cutoffs(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """(lang, cutoffs): the admitted cutoffs of each language, by rule.

    Counted are documents that pass the base checks and whose label
    ``quality`` is 0 or 1; with both labels a document counts as good.  Each
    rule of each language is one sequence of tests from the most lenient
    cutoff to the strictest, ended by the first that fails, so the limit on
    the risk is divided by the number of sequences only.  Of the admitted
    cutoffs the one that tells bad from good documents best is taken, the more
    lenient one on ties.  Rules without an admitted or useful cutoff are left out.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    exceeded = [
        F.struct(F.lit(rule).alias("rule"), sum((F.when(F.expr(value) > c, 1).otherwise(0) for c in cutoffs), F.lit(0)).alias("level"))
        for rule, (value, cutoffs) in RULES.items()
    ]
    held = counts.filter(~base_failed()).join(known, "doc_id").select("lang", "good", F.inline(F.array(*exceeded)))
    levels = held.groupBy("lang", "rule", "level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).checkpoint()
    sequences = max(1, levels.select("lang", "rule").distinct().count())
    # A document at level i exceeds the first i cutoffs.  Levels that no document has are filled in.
    grid = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(i + 1).alias("level"), F.lit(c).alias("cutoff")) for r, (_, cutoffs) in RULES.items() for i, c in enumerate(cutoffs)])
    tried = levels.select("lang").distinct().select("lang", F.inline(grid)).alias("t")
    same = F.col("t.lang").eqNullSafe(F.col("l.lang")) & (F.col("t.rule") == F.col("l.rule"))
    above = lambda c: F.coalesce(F.sum(F.when(F.col("l.level") >= F.col("t.level"), F.col(c))), F.lit(0)).alias(f"{c}_lost")
    tests = tried.join(levels.alias("l"), same, "left").groupBy("t.lang", "t.rule", "t.level", "t.cutoff").agg(
        above("good"), above("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("all_good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("all_bad")
    )
    passed = chance_of_at_most(F.col("good_lost"), F.col("all_good"), MOST_FALSE_REJECTIONS / len(RULES)) <= MOST_RISK / sequences
    more_lenient = Window.partitionBy("lang", "rule").orderBy(F.desc("level"))
    gain = F.col("bad_lost") / F.greatest("all_bad", F.lit(1)) - F.col("good_lost") / F.greatest("all_good", F.lit(1))
    admitted = tests.withColumn("passed", F.min(passed).over(more_lenient)).withColumn("gain", gain).filter("passed and gain > 0")
    best = admitted.groupBy("lang", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_rules(counts: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counts`` with base_failed, failed_rules and kept, which is true if a document fails neither."""
    cutoffs = cutoffs.checkpoint()
    if cutoffs.count() <= BROADCAST_LANGUAGES:
        cutoffs = F.broadcast(cutoffs)
    joined = counts.alias("d").join(cutoffs.alias("c"), F.col("d.lang").eqNullSafe(F.col("c.lang")), "left").select("d.*", "c.cutoffs")
    failed = F.array_compact(F.array(*[F.when(F.expr(value) > F.col("cutoffs")[rule], rule) for rule, (value, _) in RULES.items()]))
    judged = joined.select("*", base_failed().alias("base_failed")).withColumn("failed_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs")


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of each row of ``documents`` (doc_id, lang, text).

    Rows are judged one by one, so repeated ones get the same verdict.  Null
    and empty texts fail the base checks.  Without enough labels for a
    language, only the base checks apply to it.
    """
    counts = store_and_read_back(text_counts(documents), work_dir(documents.sparkSession, "quality_rules"))
    return apply_rules(counts, choose_cutoffs(counts, labels))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    judged = judge_documents(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
