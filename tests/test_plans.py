"""Properties of the physical plans that the jobs rely on to scale."""

from __future__ import annotations

from wordloom.plans import crawl_text, tfidf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(tfidf.hashing_tf(spark, sf001))
    assert "ReadSchema: struct<doc_key:bigint,text:string>" in plan


def test_tokenizer_runs_once_per_document(spark, sf001):
    for job in (crawl_text.term_frequencies, crawl_text.host_term_statistics):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all(") == 1, job.__name__


def test_per_host_top_terms_limit_before_the_shuffle(spark, sf001):
    plan = _plan(crawl_text.host_term_statistics(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_idf_weights_are_broadcast(spark, sf001):
    plan = _plan(tfidf.tfidf_fit_transform(spark, sf001))
    assert "BroadcastHashJoin" in plan
