"""Word vectors read from text files, and vocabularies saved and loaded."""
from wordloom.sources.text_vectors import import_text_vectors


def test_usable_lines_are_kept_and_others_named(spark, work_dir):
    lines = ["King 1.5 -2 0.1", "king 1 2 3", "king 1 2 3", "12 0 0 1e-3", "alone", "short 1 2", "long 1 2 3 4",
             "zero 0 0 -0.0", "nan 1 NaN 2", "inf 1 2 Infinity", "text 1 x 2", "gap 1  2"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{work_dir}/files")
    got = import_text_vectors(spark, f"{work_dir}/files", f"{work_dir}/out", dim=3)
    assert got.dtypes == [("word", "string"), ("vector", "array<float>")]
    rows = {r.word: [round(x, 6) for x in r.vector] for r in got.collect()}
    assert rows == {"King": [1.5, -2, 0.1], "king": [1, 2, 3], "12": [0, 0, 0.001]}
    bad = {r.word: r.reason for r in spark.read.parquet(f"{work_dir}/out/quarantine").collect()}
    assert bad == {"alone": "null_vector", "short": "wrong_dimension", "long": "wrong_dimension", "zero": "all_zero",
                   "nan": "not_finite", "inf": "not_finite", "text": "not_finite", "gap": "not_finite"}
