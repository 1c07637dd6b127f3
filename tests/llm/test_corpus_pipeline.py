import os

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.toPandas(), after.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(mixed) <= before and all(r.taken == r["size"] * r.copies > 0 or r["size"] == 0 for r in mixed)


def test_exact_copies_with_short_lines_leave_no_stub(spark):
    text = "The end\n\none two three four five six seven\nby A. Writer"
    more = " ".join(f"more{i}" for i in range(20))
    rows = [(1, text, len(text)), (2, text, len(text)), (3, f"{text}\n{more}", len(text) + len(more) + 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text.strip() for r in corpus_pipeline.drop_seen_lines(spark, docs, "").collect()} == {1: text, 3: more}


def test_one_row_of_each_class_stays_when_rows_share_an_id_or_have_none(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, a), (1, a), (1, f"{a} end"), (None, a), (2, b), (None, b), (None, c), (None, c), (None, f"{c} end"), (3, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "c"), (1, "a"), (2, "b"), (3, "a")]


def test_near_copies_leave_no_fragment(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(10)]
    changed = [*lines[:4], "a line of its own that no other document has at all", *lines[5:]]
    rows = [(1, "\n".join(lines)), (2, "\n".join(changed)), (3, "\n".join([lines[0], *(f"{x} new{i} words{i}" for i, x in enumerate("abcdefgh" * 3))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_seen_lines(spark, docs, "").collect()}
    assert set(kept) == {1, 3} and kept[1] == rows[0][1] and lines[0] not in kept[3]


def test_stages_keep_columns_that_share_a_name_with_theirs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    names = ["score", "items", "n_words", "spans", "n_removed", "_size"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, folder).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names), name


def test_stages_take_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).collect() == [] for _, stage in corpus_pipeline.STAGES)
