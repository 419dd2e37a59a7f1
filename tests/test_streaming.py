"""Streams equal batches: checkpointed streaming jobs give the batch results, also after a restart."""

import os
import tempfile

from sqlcheck import data_root
from tidepool.plans import behavior, documents
from tidepool.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_word_count_equals_batch_and_survives_restart(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="wc-")
    jobs.streamed_word_count(spark, root, "documents.parquet", f"{base}/cp", f"{base}/sink")
    first = _rows(jobs.newest_by_key(spark, f"{base}/sink", "word"))
    # a second start finds nothing new in its checkpoint and leaves the result unchanged
    jobs.streamed_word_count(spark, root, "documents.parquet", f"{base}/cp", f"{base}/sink")
    assert _rows(jobs.newest_by_key(spark, f"{base}/sink", "word")) == first
    assert first == _rows(documents.word_count(spark, root))


def test_stream_hot_items_equals_batch(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="hot-")
    jobs.streamed_hot_items(spark, root, "behavior_log.parquet", f"{base}/cp", f"{base}/sink")
    streamed = _rows(jobs.latest_snapshot(spark, f"{base}/sink"))
    assert streamed == _rows(behavior.hot_items(spark, root))


def test_observed_counters(spark):
    root = data_root("sf0.001")
    from tidepool.sources.tables import read_table
    counts, docs_seen, words_seen = documents.observed_word_count(read_table(spark, root, "documents"))
    total = sum(r["word_count"] for r in counts.collect())
    assert docs_seen.get["documents"] == read_table(spark, root, "documents").count()
    assert words_seen.get["words"] == total
    assert os.path.isdir(root)


def test_tail_equals_commit_rows(spark):
    from sqlcheck import odd_root
    from tidepool.plans import changes
    a = _rows(changes.order_changes_tail(spark, odd_root()))
    b = _rows(changes.commit_rows(spark, odd_root()))
    assert a == b and len(a) > 0
