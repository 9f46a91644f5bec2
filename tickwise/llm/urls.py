"""Allowing or blocking crawled pages by URL.

Fixed rules come first. Where none fits, the host's reputation decides: the rate
of bad pages among its labelled ones, shrunk by a beta-binomial prior towards
its registered domain, which is shrunk towards its suffix, and that towards all
pages. How strongly each level shrinks is estimated from how much its members
differ. A host is blocked when even the lower bound of its bad rate is too high.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import saved

Rule = tuple[str, str, str]

DEFAULT_RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
AFTER_SCHEME = r"(?s)^.*?://(.*)$"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Verdict and text of the longest rule that fits, or null. A rule fits its
    host and all subdomains where the path starts with the rule's."""
    chain = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        named = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        chain = F.when(fits, named).otherwise(chain)
    return chain


def shrunk(members: DataFrame, level: str, parents: DataFrame, parent: str) -> DataFrame:
    """Posterior ``rate`` and ``strength`` of each member of ``level``.

    ``members`` has ``level, parent, pages, bad``; ``parents`` the posterior
    ``rate`` of each ``parent``. The correlation within members follows from the
    moments of their rates around the parent's.
    """
    known = members.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    spread = F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2)
    moments = known.where("pages > 0").agg(
        F.sum(spread / (F.col("prior") * (1 - F.col("prior")))).alias("seen"),
        F.count(F.lit(1)).alias("members"),
        F.sum(F.col("pages") - 1).alias("pairs"),
    )
    alike = F.when(F.col("pairs") > 0, (F.col("seen") - F.col("members")) / F.col("pairs"))
    alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.01)), F.lit(0.001)), F.lit(0.9))
    prior = F.broadcast(moments.select((1 / alike - 1).alias("weight")))
    return saved(
        known.crossJoin(prior).select(
            *members.columns,
            ((F.col("weight") * F.col("prior") + F.col("bad")) / (F.col("weight") + F.col("pages"))).alias("rate"),
            (F.col("weight") + F.col("pages")).alias("strength"),
        )
    )


def public_suffixes() -> list[str]:
    """Rules of the public suffix list (publicsuffix.org) that comes with the package."""
    lines = pkgutil.get_data(__package__, "public_suffix_list.dat").decode("utf-8").splitlines()
    return [line.split()[0] for line in lines if line.strip() and not line.startswith("//")]


def suffix_length(rules: Sequence[str]) -> Callable[[str], int]:
    """Function giving the number of labels in a host's suffix. The longest rule
    that fits counts, ``*`` fits any label, and a rule with ``!`` is an exception
    from one with ``*``. Without any, the last label is the suffix."""
    known = {*rules}
    for rule in rules:
        if not rule.isascii():
            # hosts may have the encoded form of the same name
            known.add(".".join(p if p.isascii() else "xn--" + p.encode("punycode").decode() for p in rule.split(".")))

    def length(host: str) -> int:
        labels = host.split(".")
        for at in range(len(labels)):
            name, parent = ".".join(labels[at:]), ".".join(["*", *labels[at + 1 :]])
            if "!" + name in known:
                return len(labels) - at - 1
            if name in known or parent in known:
                return len(labels) - at
        return 1

    return length


def host_reputation(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """``host, rate, strength`` from ``host, pages, bad`` (labelled pages)."""
    labels = F.split("host", r"\.")
    hosts = hosts.withColumn("length", F.udf(suffix_length(long_suffixes), "int")("host"))
    length = F.col("length")
    last = lambda n: F.when(F.size(labels) <= n, F.col("host")).otherwise(F.array_join(F.slice(labels, -n, n), "."))
    named = saved(hosts.withColumn("suffix", last(length)).withColumn("domain", last(length + 1)))
    total = lambda df, *keys: df.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    everything = total(named.withColumn("root", F.lit("")), "root").select(
        "root", ((F.col("bad") + 1) / (F.col("pages") + 2)).alias("rate")
    )
    suffixes = shrunk(total(named, "suffix").withColumn("root", F.lit("")), "suffix", everything, "root")
    domains = shrunk(total(named, "suffix", "domain"), "domain", suffixes, "suffix")
    return shrunk(named.select("host", "domain", "pages", "bad"), "host", domains, "domain").select(
        "host", "rate", "strength"
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_bad: float = 0.3,
    deviations: float = 1.64,
    long_suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """A verdict for every page.

    ``pages`` has ``page_id, url``; ``outcomes`` has ``page_id, bad`` (boolean)
    for labelled pages, where null counts as unlabelled and repeated labels of a
    page as one, bad if any is. Other columns are ignored. A null URL or one
    without ``://`` has an empty host, judged like any other. ``long_suffixes`` are
    rules as in the public suffix list, which is the default. Returns ``page_id,
    host, path, rule`` (null if none fits), ``verdict, bad_rate``. An empty
    table gives an empty one.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = outcomes.where("bad is not null and page_id is not null").groupBy("page_id").agg(
        F.max(F.col("bad").cast("int")).alias("bad")
    )
    hosts = saved(
        parts.select("page_id", "host")
        .join(labels, "page_id", "left")
        .groupBy("host")
        .agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    )
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("strength") + 1))
    judged = host_reputation(hosts, public_suffixes() if long_suffixes is None else long_suffixes).select(
        F.col("host").alias("_host"),
        F.col("rate").alias("bad_rate"),
        F.when(F.col("rate") - deviations * spread > max_bad, "block").otherwise("allow").alias("_verdict"),
    )
    fixed = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        parts.join(judged, F.col("host") == F.col("_host"), "left")
        .withColumn("_rule", fixed)
        .select(
            "page_id",
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", "_verdict", F.lit("allow")).alias("verdict"),
            "bad_rate",
        )
    )
