"""The whole corpus pipeline on small made-up tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, _id string, _sha string, `a.b` int, `__source` string, kept boolean"


def write_tables(spark, folder, rows, labels):
    full = [(i, text, "en", source, len(text or ""), "x", "y", 1, "z", False) for i, text, source in rows]
    spark.createDataFrame(full, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline_of_odd_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join("w%d" % rng.randrange(5000) for _ in range(rng.randrange(30, 60))) for _ in range(60)]
    rows = [(i, text, f"s{i % 2}") for i, text in enumerate(texts)]
    rows += [(100, texts[0], "s0"), (101, texts[1].upper() + " more", None), (None, texts[2], None), (None, texts[3] + " end", "s1"),
             (7, texts[7], "s1"), (200, "hello world", "s0"), (201, None, "s0"), (202, "", None), (203, "a", "s1")]
    write_tables(spark, tmp_path, rows, [(1, 1, 0), (200, 0, 0), (None, 0, 1)])
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One document of each group of copies stays, and all others but the short ones.
    assert {r.doc_id for r in got} == set(range(60))
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in got)
    assert len(got) > 60  # the mix repeats documents


def test_pipeline_of_an_empty_table(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_the_columns(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "word " * 7 + "one two three " * 9, None)], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
