"""Vector links and URL rules against plain Python versions over small rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tidecast.llm.embedding_dedup import near_duplicate_vectors
from tidecast.llm.url_filter import filter_urls

VECTORS = "vec_id long, embedding array<float>, label int, n_links string"
RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/private", "block"),
    ("shop.example.net", "/", "allow"), ("org", "/fr/", "allow"),
]


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 16))
    points = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.1, centres[:20]]).astype("f4")
    rows = [(i, p.tolist(), int(i % 150 % 4) if i % 50 else None, "clash") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(1000 + i, vector, 1, None) for i, vector in enumerate(odd)]
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows[: len(points)]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    component = np.arange(len(points))
    for _ in range(len(points)):
        lower = np.minimum(component, np.where(linked, component, len(points)).min(1))
        if (lower == component).all():
            break
        component = lower
    expected = {(i, int(linked[i].sum()), int(component[i]), bool(component[i] == i)) for i in range(len(points))}
    expected |= {(1000 + i, 0, 1000 + i, True) for i in range(len(odd))}
    assert {tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()} == expected
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_links_in_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(5)
    others = rng.normal(size=(1200, 64))
    group = rng.normal(size=64) + rng.normal(size=(800, 64)) * 0.23
    points = np.concatenate([others, group]).astype("f4")
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    linked = int((unit @ unit.T >= 0.93).sum()) - len(points)
    rows = [(i, p.tolist(), 1, None) for i, p in enumerate(points)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * linked <= found <= linked


def _judge(url: str | None) -> tuple:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fitting = [
        (len(h + p), h + p, verdict) for h, p, verdict in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("partitions", [1, 7])
def test_longest_rule_decides(spark, partitions):
    urls = [None, "", "no scheme", "http://", "http://NET/", "http://net", "https://www.Example.net/en/x?a=://b"]
    urls += ["http://example.net/en/private/1", "http://a.shop.example.net/en/x", "http://badexample.net/en/"]
    urls += ["http://x.org/fr/", "http://x.org/f", "http://org/fr/é#t", "http://x.com/", "http://x.com/"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(partitions)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found == {i: _judge(u) for i, u in enumerate(urls)}
    assert filter_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_rule_reaches_urls_many_blocks_later(spark):
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalescing)
    spark.conf.set(coalescing, "false")
    try:
        urls = [f"http://example{i}.net/page/{i}" for i in range(400)] + [f"http://host{i}.com/" for i in range(50)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
        found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    finally:
        spark.conf.set(coalescing, before)
    assert found == {i: _judge(u) for i, u in enumerate(urls)}
