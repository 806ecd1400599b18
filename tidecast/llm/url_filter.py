"""Allow and block URLs by host and path rules, with a sort-merge range join.

A key is the reversed host, a separator and the path: ``net.example|/en/``. A rule
covers the interval of keys that start with its own key. Rules and URLs are sorted
together. Each rule carries the stack of rules that are still active when it
starts, itself on top; a URL takes the stack of the last rule before it, drops the
rules that have ended and uses the top one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import Workspace

#: Sorts before every character that a host or path can hold.
END = "\u0001"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(END), path)


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key and the stack of rules active at its start, outermost first."""
    keyed = rules.select(
        F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).where("host is not null and verdict is not null")
    keyed = keyed.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _reversed_key(F.col("host"), F.col("path")).alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    outer = keyed.select(F.col("key").alias("outer_key"), F.struct("key", "rule", "verdict").alias("entry"))
    starts = F.transform(F.sequence(F.instr("key", END), F.length("key")), lambda n: F.substring("key", F.lit(1), n))
    return (
        keyed.select("key", F.explode(starts).alias("outer_key"))
        .join(outer, "outer_key")
        .groupBy("key")
        .agg(F.array_sort(F.collect_list("entry")).alias("stack"))
    )


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Judge every row's URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    fits its host and all subdomains if the URL's path starts with the rule's path.
    The longest rule text (host and path) wins, then the longest host. Of equal
    rules with two verdicts, ``block`` wins.

    Returns the rows of ``pages`` with ``host``, ``path``, ``rule`` (host and path
    of the rule, or null) and ``verdict`` (``default`` where no rule fits). Columns of these
    names are replaced. A null URL, or one without ``://``, has an empty host and
    path, which no rule fits. Repeated rows stay.
    """
    workspace = Workspace(pages.sparkSession, "url-filter")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(
        *kept, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    # One key for the host and for each domain above it; copies of an address are judged once.
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    addresses = (
        parsed.select("host", "path").distinct().where("host <> ''")
        .select("host", "path", F.explode(domains).alias("domain"))
        .select("host", "path", _reversed_key(F.col("domain"), F.col("path")).alias("key"))
    )
    stacked = _with_stacks(rules)
    empty = F.lit(None).cast(stacked.schema["stack"].dataType)
    events = stacked.select(
        "key", "stack", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")
    ).unionByName(addresses.withColumn("stack", empty))
    # Rules sort before the addresses of the same key. The blocks are stored, so that
    # the sweep and the stacks handed from block to block see the same ones.
    blocks = workspace.store(
        events.withColumn("is_url", F.col("host").isNotNull())
        .repartitionByRange("key", "is_url")
        .withColumn("block", F.spark_partition_id())
    )
    # Only rules have a stack to hand on; a block may well end with an address.
    last = F.max_by("stack", F.when(~F.col("is_url"), F.col("key")))
    handed = blocks.groupBy("block").agg(last.alias("own")).select(
        "block",
        F.last("own", ignorenulls=True)
        .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    sweep = Window.partitionBy("block").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = F.filter(F.coalesce("current", "before"), lambda r: F.startswith(F.col("key"), r["key"]))
    best = F.max(F.struct(F.length("top.rule").alias("size"), F.instr("top.key", END).alias("depth"), "top"))
    judged = (
        blocks.withColumn("current", F.last("stack", ignorenulls=True).over(sweep))
        .where("is_url")
        .join(handed, "block", "left")
        .select("host", "path", F.try_element_at(active, F.lit(-1)).alias("top"))
        .where("top is not null")
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", F.col("best.top.rule").alias("rule"), F.col("best.top.verdict").alias("verdict"))
    )
    return parsed.join(judged, ["host", "path"], "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
