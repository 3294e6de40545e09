"""The corpus pipeline on a few documents made up here."""

import random

from moodgrid.llm.queries import table

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choices([f"word{c}{d}" for c in "abcdefgh" for d in "xyzuvw"], k=80))
    test = text()
    rows = [(i, text(), "en", "s", 1) for i in range(20)]
    rows += [(20, rows[3][1], "en", "s", 1), (21, test, "en", "s", 1), (22, "--- 123", "en", "s", 1), (23, None, None, None, None),
             (24, text() + " mail jo@mail.example.com", "en", "s", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, test)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        docs = after
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left) == [*range(20), 24] and "jo@mail" not in left[24]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(left)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(10)
    a, b, c, d = (" ".join(f"word{rng.randrange(10 ** 6)}" for _ in range(80)) for _ in range(4))
    rows = [(5, a), (5, a), (5, b), (3, a), (None, c), (None, c), (None, d), (7, d), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(5, b), (3, a), (None, c), (7, d), (8, None)], key=str)
