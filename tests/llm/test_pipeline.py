"""Every stage of the corpus pipeline on texts made up for the test, and all of them together."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, later_id long, found_id long, id long, count long"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


PASSAGE = words("passage", 14)
SHARED = "\n".join(words(f"shared{i}", 12) for i in range(6))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(1000 + i, words(i, 40) + (" foulword badspeech" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    documents(spark, [(i, t) for i, t, _ in labelled]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, toxic) for i, _, toxic in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", "the"), ("q3", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t), 7, 7, 7, 7) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n "), (4, words("plain", 60)), (5, "the")]


def kept_ids(stage, spark, rows, folder):
    docs = documents(spark, rows)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(r.doc_id for r in out.collect())


def test_toxic_documents_go(spark, folder):
    labelled = spark.read.parquet(f"{folder}/documents.parquet")
    docs = labelled.unionAll(documents(spark, [*ODD, (6, words("x", 30) + " badspeech foulword"), (6, words("x", 30) + " badspeech foulword")]))
    out = pipeline.drop_toxic(spark, docs, folder)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.where("doc_id < 1000").collect()) == [1, 2, 3, 4, 5]
    assert out.where("doc_id >= 1000").count() == 300


def test_later_line_runs_are_cut(spark, folder):
    rows = [*ODD, (6, "first\n" + SHARED), (7, "second\n" + SHARED + "\nend"), (8, SHARED), (8, SHARED)]
    got = {r.doc_id: r.text for r in pipeline.drop_repeated_lines(spark, documents(spark, rows), folder).collect()}
    assert got == {**dict(ODD), 6: "first\n" + SHARED, 7: "second\nend", 8: ""}


def test_one_near_copy_stays(spark, folder):
    text = words("copy", 300)
    rows = [*ODD, (6, text), (7, text.upper()), (8, text), (8, text)]
    assert kept_ids(pipeline.drop_near_copies, spark, rows, folder) == [1, 4, 5, 6]


def test_passages_count_and_short_items_do_not(spark, folder):
    rows = [*ODD, (6, f"so {PASSAGE.upper()} it is"), (7, " ".join(PASSAGE.split()[:9])), (8, "the " * 50), (8, "the " * 50)]
    assert kept_ids(pipeline.drop_contaminated, spark, rows, folder) == [1, 2, 3, 4, 5, 7, 8, 8]


def test_texts_become_ids_that_decode(spark, folder):
    got = pipeline.encode_documents(spark, documents(spark, [*ODD, (5, "the")]), folder).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [3, 4, 5, 5]
    assert all(r.exact and len(r.ids) == r.n_tokens > 1 for r in got if r.doc_id != 3)


def test_all_stages_together(spark, folder, tmp_path):
    text = words("kept", 200)
    rows = [*ODD, (6, text), (7, text), (8, "one\n" + SHARED), (9, SHARED), (10, f"{words('c', 40)} {PASSAGE}"), (11, words("t", 40) + " foulword badspeech")]
    spark.read.parquet(f"{folder}/documents.parquet").unionAll(documents(spark, rows)).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    out = pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.where(F.col("doc_id") < 1000).collect()) == [4, 5, 6, 8]
    assert out.where("doc_id >= 1000").count() == 300
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{table}.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").collect() == []
