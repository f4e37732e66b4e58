"""Restartable streaming jobs on small landing folders built by the test."""

from __future__ import annotations

import dataclasses
import datetime as dt

from wordloom.sources.crawl import CRAWL_SCHEMA
from wordloom.streaming import jobs
from wordloom.streaming.sources import crawl_stream

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def _rec(key, text, crawled_h, ingested_h, host="a.example"):
    crawled = None if crawled_h is None else T0 + dt.timedelta(hours=crawled_h)
    return (key, f"http://{host}/{key}", host, text, crawled, T0 + dt.timedelta(hours=ingested_h), "s0")


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, CRAWL_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_dedup_survives_restart_and_late_copies(spark, work_dir):
    landing, out, ckpt = f"{work_dir}/landing", f"{work_dir}/out", f"{work_dir}/ckpt"
    # Made-up records: key 2 is delivered again in a later file, key 3 twice in one file.
    _land(spark, landing, "f1", [_rec(1, "alpha beta", 0, 1), _rec(2, "gamma", 0, 2),
                                 _rec(3, None, None, 3), _rec(3, None, None, 3)])
    jobs.run_dedup_records(crawl_stream(spark, f"{landing}/*"), out, ckpt)
    assert sorted(r.doc_key for r in jobs.read_dedup_records(spark, out).collect()) == [1, 2, 3]
    _land(spark, landing, "f2", [_rec(4, "delta", 1, 0), _rec(2, "gamma", 0, 2)])
    jobs.run_dedup_records(crawl_stream(spark, f"{landing}/*"), out, ckpt)
    # A third run with nothing new changes nothing.
    jobs.run_dedup_records(crawl_stream(spark, f"{landing}/*"), out, ckpt)
    assert sorted(r.doc_key for r in jobs.read_dedup_records(spark, out).collect()) == [1, 2, 3, 4]


def test_daily_term_counts_drop_late_records(spark, work_dir):
    landing, out, ckpt = f"{work_dir}/landing", f"{work_dir}/out", f"{work_dir}/ckpt"
    _land(spark, landing, "f1", [_rec(1, "Alpha beta, the alpha.", 0, 1), _rec(2, "beta x", 30, 31)])
    jobs.run_daily_term_counts(crawl_stream(spark, f"{landing}/*"), out, ckpt)
    # Crawled 100 hours before arrival: too late; and a repeat of key 1.
    _land(spark, landing, "f2", [_rec(5, "alpha", -100, 0), _rec(1, "Alpha beta, the alpha.", 0, 1)])
    jobs.run_daily_term_counts(crawl_stream(spark, f"{landing}/*"), out, ckpt)
    got = sorted((r.window_start.day, r.term, r.n) for r in jobs.read_daily_term_counts(spark, out).collect())
    assert got == [(5, "alpha", 2), (5, "beta", 1), (6, "beta", 1)]
    late = [(r.day.day, r.n_late) for r in jobs.read_late_counts(spark, out).collect()]
    assert late == [(5, 1)]


def _page(batch, url, versions):
    return (url, 10 * batch, T0, 1, versions)


def test_merged_table_reads_the_newest_snapshot_and_later_batches(spark, work_dir):
    table = dataclasses.replace(jobs.PAGES, snapshot_every=3)

    def add(batch_id, *rows):
        table.add(spark.createDataFrame(rows, table.schema), work_dir, batch_id)

    def keys(**kwargs):
        return {r.url: r.doc_key for r in table.read(spark, work_dir, **kwargs).collect()}

    assert keys() == {}
    add(0, _page(0, "a", 1), _page(0, "b", 1))
    add(1, _page(1, "a", 2))
    add(2, _page(2, "c", 1))
    add(3, _page(3, "b", 2))
    assert keys() == {"a": 10, "b": 30, "c": 20} and keys(before=2) == {"a": 10, "b": 0}
    plan = table.read(spark, work_dir)._jdf.queryExecution().executedPlan().toString()
    assert "upto=2" in plan and "(batch#" in plan
    # A batch that is run again after a failure replaces its own rows, also in the snapshot.
    add(2, _page(2, "c", 1), _page(2, "d", 1))
    assert keys() == {"a": 10, "b": 30, "c": 20, "d": 20}


def test_an_unfinished_snapshot_is_not_read(spark, work_dir):
    table = dataclasses.replace(jobs.DOC_FREQUENCIES, snapshot_every=100)
    for batch_id in range(2):
        table.add(spark.createDataFrame([(1, 5)], table.schema), work_dir, batch_id)
    spark.createDataFrame([(1, 999)], table.schema).write.parquet(f"{work_dir}/doc_freq/snapshots/upto=1")
    assert [tuple(r) for r in table.read(spark, work_dir).collect()] == [(1, 10)]
