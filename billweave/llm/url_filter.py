"""URL allowlist and blocklist filtering, with decisions propagated to every alias of a page.

A blocked site is still reachable through redirects, mirrors and copies that declare it as canonical.
These links form a graph of normalized URLs in which each connected component is one logical page.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    sequence,
    struct,
    when,
)

from billweave.llm import urls
from billweave.llm.corpus import store
from billweave.operators.components import connected_components
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import frees_scratch

ALLOW, BLOCK = "allow", "block"

# DNS limit on the number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (action, host, path) tuples.

    Read large rule sets from a file with the same columns instead.
    """
    schema = pa.schema([(name, pa.string()) for name in ("action", "host", "path")])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


@frees_scratch
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block ``verdict`` to every row of ``pages`` (``page_id``, ``url``, ``html``).

    A rule (``action``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix.
    The longest match applies, and allow wins ties. A page with no matching rule is allowed if any
    alias is explicitly allowed, otherwise blocked if any alias is blocked, and allowed by default.

    Aliases come from canonical links, meta refreshes, ``www.`` and ``m.`` mirrors, and the crawl's
    ``redirects`` (``url``, ``target``). They are resolved transitively, including through URLs that
    were not crawled. A URL that is null or has no ``://`` gets an empty host and path, no rule and no
    alias. Page ids do not affect the result, so they may be null or duplicated.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule``, ``verdict``, the inherited
    ``alias_rule`` if no rule matched directly, and ``alias_group``, which all aliases of a page share.
    """
    url = col("url")
    url_parts = [
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        urls.address(url).alias("address"),
    ]
    pages = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string")
    )
    pages = store(
        pages.select(
            "page_id",
            "url",
            *url_parts,
            urls.extract_declared_targets(col("html")).alias("targets"),
        )
    )
    links = store(_extract_links(pages, redirects))
    link_urls = links.select(explode(array("url", "target")).alias("url")).select(
        *url_parts
    )
    rule_matches = store(
        _match_longest_rules(
            union_all([pages.select(*link_urls.columns), link_urls]).filter(
                isnotnull("address")
            ),
            rules,
        )
    )

    edges = links.select(
        urls.address(col("url")).alias("node"),
        urls.address(col("target")).alias("neighbour"),
    )
    components = connected_components(edges).toDF("address", "component")
    # "allow" sorts first, which gives it precedence.
    decision = F.min(struct("action", "rule")).alias("alias")
    group_decisions = (
        _with_alias_group(rule_matches, components).groupBy("alias_group").agg(decision)
    )

    pages_with_rules = _with_alias_group(
        join_skewed(pages, rule_matches, link_urls.columns, "left"), components
    )
    return join_skewed(pages_with_rules, group_decisions, "alias_group", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", "alias.action", lit(ALLOW)).alias("verdict"),
        when(isnull("rule"), col("alias.rule")).alias("alias_rule"),
        "alias_group",
    )


def _extract_links(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    declared_links = pages.select("url", explode("targets").alias("target"))
    links = [
        declared_links.withColumn(
            "target", urls.resolve_url(col("url"), col("target"))
        ),
        pages.select("url", urls.to_bare_host_url(col("url")).alias("target")),
    ]
    return union_all(
        links if redirects is None else [*links, redirects.select("url", "target")]
    ).na.drop()


def _match_longest_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each URL that has a match.

    Rules are joined on the URL's host and each of its parent domains.
    """
    invalid_action_error = raise_error(
        lit(f"A rule's action must be {ALLOW} or {BLOCK}")
    )
    rules = rules.select(
        when(col("action").isin(ALLOW, BLOCK), col("action"))
        .otherwise(invalid_action_error)
        .alias("action"),
        urls.host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    label_counts = sequence(
        lit(1), least(regexp_count("host", lit(r"\.")) + 1, lit(_MAX_LABELS))
    )
    domain = expr("substring_index(host, '.', -labels)")
    domains = urls_df.withColumn("labels", explode(label_counts)).withColumn(
        "domain", domain
    )
    matches = join_skewed(domains, rules, "domain").filter(
        col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-length(rule), "action", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy(*urls_df.columns)
        .agg(best_match)
        .select(*urls_df.columns, "best.action", "best.rule")
    )


def _with_alias_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_skewed(df, components, "address", "left")
    return joined.withColumn("alias_group", coalesce("component", "address"))
