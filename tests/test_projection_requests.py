"""Requests for all words share one fit; each of them still gets all coordinates."""

import random

from wordloom.plans import embeddings


def write_tables(spark, folder, n_words):
    rng = random.Random(3)
    words = [(f"w{i}", [rng.gauss(0, 1) for _ in range(100)]) for i in range(n_words)]
    spark.createDataFrame(words, "word string, vector array<float>").write.parquet(f"{folder}/word_vectors.parquet")
    sets = [(1, None, None), (2, None, 0), (3, ["w0", "w1", "w1"], None), (4, None, 5), (5, None, -1), (6, ["none"], 0)]
    spark.createDataFrame(sets, "set_id bigint, words array<string>, sample_size int").write.parquet(
        f"{folder}/projection_sets.parquet")


def test_vectors_are_not_copied_per_request(spark, work_dir):
    write_tables(spark, work_dir, 20)
    rows, _ = embeddings.chosen_rows(spark, work_dir)
    assert rows.count() == 20 + 3 + 5
    got = embeddings.project_word_sets(spark, work_dir, f"{work_dir}/out").collect()
    found = {i: sorted((r.pos, r.word, r.pc1, r.pc2) for r in got if r.set_id == i) for i in range(1, 7)}
    assert [len(found[i]) for i in range(1, 7)] == [20, 20, 3, 5, 20, 0]
    assert found[1] == found[2] == found[5]
    left = spark.read.parquet(f"{work_dir}/out/left_out").collect()
    assert [(r.set_id, r.reason) for r in left] == [(6, "unknown_word")]


def test_each_request_for_too_few_words_is_left_out(spark, work_dir):
    write_tables(spark, work_dir, 2)
    assert embeddings.project_word_sets(spark, work_dir, f"{work_dir}/out").where("set_id in (1, 2, 5)").count() == 0
    left = spark.read.parquet(f"{work_dir}/out/left_out").where("set_id in (1, 2, 5)").collect()
    assert {(r.set_id, r.reason) for r in left} == {(i, "fewer_than_3_rows") for i in (1, 2, 5)}
