"""Linked documents gather in shards; short benchmark items; columns with clashing names.
All texts are made up for the tests."""

import random

import pytest

from reviewlake.llm import  near_copies, urls
from reviewlake.llm.tables import stored


def pairs_cut(rows, n_copies):
    """Pairs of a family in different shards, and the bytes of every shard."""
    shard, held = {r.doc_id: r.shard for r in rows}, [0] * 4
    for r in rows:
        held[r.shard] += r.size
    families = [[shard[i + j] for j in range(n_copies)] for i in range(0, len(shard), n_copies)]
    return sum(f[i] != f[j] for f in families for i in range(n_copies) for j in range(i)), held


def test_long_paths_cost_no_further_passes_and_small_sections_count(spark, monkeypatch):
    """Equal paths of 200 segments, and a blocked section of 6 among 2000 pages."""
    written = []
    monkeypatch.setattr(urls, "stored", lambda df, name: written.append(name) or stored(df, name))
    listed = [("http://a.net/" + "trap/" * 200, False)] * 5 + [(f"http://b.net/n{i % 40}/{i}", False) for i in range(2000)]
    listed += [(f"http://b.net/spam/{i}", True) for i in range(6)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(listed)], "page_id long, url string")
    judged = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(listed) if i != 2006], "page_id long, blocked boolean")
    rows = urls.judge_urls(pages, [], judged).collect()
    assert len(rows) == len(listed) and all((r.verdict == "block") == listed[r.page_id][1] for r in rows)
    assert len(written) < 10
