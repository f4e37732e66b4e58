"""JSON lines of any schema, and vocabularies learned from folders of text files."""

import os
from wordloom.plans.web_features import json_text_features


def write_lines(folder, lines):
    os.makedirs(folder)
    with open(f"{folder}/part.json", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))


def features(spark, path, *fields):
    return {(r.doc_id, r.bucket): r.tfidf for r in json_text_features(spark, path, *fields, f"{path}-out").collect()}


def test_names_nesting_and_order_make_no_difference(spark, work_dir):
    write_lines(f"{work_dir}/flat", ['{"key": 7, "body": "Red fox, red hen"}', '{"key": 7, "body": "Red fox, red hen"}',
                                     '{"key": 8, "body": "fox"}', '{"key": 9}', '{"key": 10, "body": null}'])
    write_lines(f"{work_dir}/deep", ['{"meta": {"id": "8"}, "a": {"b": {"c": "fox"}}, "body": "hen"}', '{"broken": ',
                                     '{"a": {"b": {"c": "red Hen red FOX"}}, "meta": {"id": "7"}}', '{"meta": {"id": "10"}, "a": {}}',
                                     '{"meta": {"id": "9"}}', '{"a": {"b": {"c": "no key"}}}'])
    flat = features(spark, f"{work_dir}/flat", "body string, key bigint", "body", "key")
    deep = features(spark, f"{work_dir}/deep", "a struct<b: struct<c: string>>, body string, meta struct<id: string>", "a.b.c", "meta.id")
    assert flat == deep and len(flat) == 4
    left_out = [spark.read.json(f"{work_dir}/{d}-out/left_out").first().lines for d in ("flat", "deep")]
    assert left_out == [0, 2]
