"""Allow and block URLs by host and path rules, with joins on hashed URL expressions.

A URL is expanded into every host suffix (``a.b.com``, ``b.com``, ``com``) combined with
every directory of its path (``/``, ``/x/``, ``/x/y/``). Rules are keyed the same way, so a
rule can only apply to a URL that holds its key: an equi-join on a short hash prefix finds
the candidates, the full digest and the path confirm them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and action of each rule; a rule covers its host, all subdomains and all longer paths.
HOST_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The authority after the first ``://``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _keyed(df: DataFrame, host: str, directory: str) -> DataFrame:
    digest = F.sha2(F.concat_ws("\n", host, directory), 256)
    return df.withColumn("_digest", digest).withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides each distinct URL: columns ``url``, ``rule``, ``action``.

    ``urls`` has a column ``url``; ``rules`` has ``host``, ``path`` (starting with ``/``) and
    ``action``. URLs that no rule covers are absent. The longest rule wins; of two equally
    long ones, the smaller in text order. Null and unparsable URLs match nothing. Rules may
    number millions: Spark broadcasts them only below its size threshold.
    """
    keyed_rules = _keyed(
        rules.where("host IS NOT NULL AND path IS NOT NULL").select(
            F.concat("host", "path").alias("rule"), F.col("host").alias("_rule_host"),
            F.col("path").alias("_rule_path"), "action", _directory(F.col("path")).alias("_rule_dir")),
        "_rule_host", "_rule_dir")
    # Deeper expressions than any rule has can't match, so they are never produced.
    deepest = keyed_rules.agg(F.max(F.size(F.split("_rule_host", r"\."))),
                              F.max(F.size(F.split("_rule_dir", "/")))).first()
    labels, levels = deepest[0] or 0, deepest[1] or 0
    parts = (urls.select("url").where("url IS NOT NULL").distinct()
             .select("url", url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"))
             .where("_host != ''"))
    hosts = parts.withColumn("_n", F.explode(F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.least(F.lit(labels), F.size(F.split("_host", r"\.")))))))
    paths = (hosts.withColumn("_suffix", F.expr("substring_index(_host, '.', -_n)"))
             .withColumn("_m", F.explode(F.sequence(
                 F.lit(1), F.greatest(F.lit(1), F.least(F.lit(levels - 1), F.size(F.split("_path", "/")) - 1)))))
             .withColumn("_dir", F.expr("substring_index(_path, '/', _m) || '/'")))
    found = _keyed(paths, "_suffix", "_dir").alias("u").join(keyed_rules.alias("r"), "_prefix").where(
        (F.col("u._digest") == F.col("r._digest")) & (F.col("_suffix") == F.col("_rule_host"))
        & F.startswith(F.col("_path"), F.col("_rule_path")))
    best = F.min(F.struct((-F.length("rule")).alias("size"), "rule", "action"))
    return found.groupBy("url").agg(best.alias("_best")).select("url", "_best.rule", "_best.action")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, in place of
    columns of those names; all others stay, whatever they are called. Rows without a matching
    rule get a null rule and ``default``."""
    decided = match_rules(pages, rules).select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.col("action").alias("_action"))
    url = pages["url"]
    added = {"host": url_host(url), "path": url_path(url), "rule": decided["_rule"],
             "verdict": F.coalesce(decided["_action"], F.lit(default))}
    kept = [pages[f"`{c}`"] for c in pages.columns if c.lower() not in added]
    return pages.join(decided, url == decided["_url"], "left").select(*kept, *[c.alias(name) for name, c in added.items()])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, the deciding rule and the verdict."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, action string")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
