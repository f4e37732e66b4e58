"""DuckDB SQL stating what the exact jobs of :mod:`wordloom.plans.quality` return."""

# The JSON-lines round trip gives back every input row unchanged.
READ_JSON_CORPUS_SQL = "SELECT doc_key, url, host, text, crawled_at, ingested_at, shard FROM crawl_records"
