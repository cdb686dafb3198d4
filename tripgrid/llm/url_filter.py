"""Classify URLs using allow and block rules, propagated to other hosts through the link graph.

Trust propagates along links from hosts with allowed pages (TrustRank; Gyöngyi et al., 2004). Distrust propagates along
reversed links from hosts with blocked pages, since a host controls its outgoing links (Anti-TrustRank; Krishnan and
Raj, 2006). This module uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.settings import MAX_HOST_LINKS
from tripgrid.llm.tables import settle
from tripgrid.operators.spreading import (
    skew_join,
    materialize_lookup_table,
    spread,
    union_all,
)

_ANCHOR_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)
_HIDDEN_HTML_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NODE_KEYS = ["kind", "host"]
_STEPS_PER_CHECKPOINT = 6


def classify_urls(
    pages: DataFrame, rules: DataFrame, threshold: float = 0.25, **options: float
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule`, `verdict`, `trust` and `distrust` for each row of `pages`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties prefer block rules, then
    the longer path. Rules containing a null are ignored. If no rule matches, `rule` is null and the page is blocked
    when its host's distrust exceeds its trust by at least `threshold`. A host's seed scores are the fractions of its
    pages allowed and blocked by rules. PageRank splits a blocked host's distrust among all hosts that link to it, so a
    single link to a popular blocked host does not cause a block. A link farm whose hosts also link to each other
    recirculates its distrust and reaches the threshold sooner.

    A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph and is allowed. A null
    `html` has no links, and a very long one is scanned in full by the task that reads it. Duplicate rows are each
    classified and counted. `options` are passed to `propagate_trust`.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)).alias("host")
    urls = pages.select(
        "page_id", host, F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1).alias("path")
    )
    urls_with_rules = _apply_rules(urls, rules)
    verdict_ratios = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(name)
        for name, verdict in (("trust", "allow"), ("distrust", "block"))
    ]
    seeds = (
        urls_with_rules.where(F.col("host") != "").groupBy("host").agg(*verdict_ratios)
    )
    scores = propagate_trust(
        extract_host_links(pages.select(host, "html")), seeds, **options
    )
    scored_urls = skew_join(
        urls_with_rules, materialize_lookup_table(scores), "host", "left"
    ).fillna(0.0, ["trust", "distrust"])
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, "block"
    ).otherwise("allow")
    verdict = F.coalesce("verdict", graph_verdict).alias("verdict")
    return scored_urls.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (`source`, `target`) edges from each page's `host` to the other hosts its `html` links to."""
    visible_html = F.regexp_replace(
        F.col("html").cast("string"), _HIDDEN_HTML_PATTERN, " "
    )
    targets = F.explode(
        F.array_distinct(
            F.regexp_extract_all(visible_html, F.lit(_ANCHOR_HOST_PATTERN), 1)
        )
    )
    links = pages.where(F.col("host") != "").select(
        F.col("host").alias("source"), targets.alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .where("source <> target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute personalised PageRank per `host`: `trust` over `links` and `distrust` over the reversed links.

    A host's score is its seed plus `damping` times its neighbours' contributions, with each neighbour splitting its
    score evenly across its edges. Scores are not normalized to sum to 1, so thresholds are independent of graph size.
    Unreached hosts are omitted. Iteration stops once all remaining steps could add at most `tolerance` in total, which
    bounds the error of every score regardless of the number of hosts. The residual mass decays by a factor of
    `damping` or faster per step.

    The links are partitioned once and never reshuffled. Each step shuffles only the hosts reached since the last
    checkpoint, and the score deltas of all checkpoints are summed at the end.
    """
    if not 0 < damping < 1 or not 0 < tolerance < 1:
        raise ValueError("the damping and the tolerance must lie between 0 and 1")
    adjacency, hubs = _build_adjacency(links, damping)
    seed_scores = seeds.selectExpr(
        "stack(2, 'trust', host, trust, 'distrust', host, distrust) AS (kind, host, gain)"
    )
    deltas = [
        settle(seed_scores.where("gain > 0").withColumn("arrived", F.col("gain")))
    ]
    try:
        has_links = adjacency.persist().count() > 0
        while (
            has_links
            and (deltas[-1].agg(F.sum("arrived")).first()[0] or 0)
            * damping
            / (1 - damping)
            > tolerance
        ):
            active_nodes = (
                deltas[-1].where("arrived > 0").withColumn("gain", F.lit(0.0))
            )
            for _ in range(min(2 * len(deltas), _STEPS_PER_CHECKPOINT)):
                active_nodes = _propagate_step(active_nodes, adjacency, hubs)
            deltas.append(settle(active_nodes))
    finally:
        adjacency.unpersist()
    return (
        union_all(deltas)
        .groupBy("host")
        .pivot("kind", ["trust", "distrust"])
        .sum("gain")
        .fillna(0.0)
    )


def _build_adjacency(links: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Return the sharded adjacency lists and a lookup table of `n_shards` for each hub (high-degree node).

    The adjacency table holds the `neighbours` and their edge weight (`share`) per node and `shard`, partitioned and
    sorted for a sort-merge join.
    """
    bidirectional_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, neighbour)"
    edges = settle(links.selectExpr(bidirectional_expr))
    n_shards = F.ceil(F.count("*") / MAX_HOST_LINKS.get(links.sparkSession)).alias(
        "n_shards"
    )
    degrees = settle(
        edges.groupBy(_NODE_KEYS).agg((damping / F.count("*")).alias("share"), n_shards)
    )
    sharded = skew_join(edges, degrees, _NODE_KEYS).withColumn(
        "shard", F.pmod(F.xxhash64("neighbour"), "n_shards")
    )
    aggregates = F.first("share").alias("share"), F.collect_list("neighbour").alias(
        "neighbours"
    )
    adjacency = (
        spread(sharded, *_NODE_KEYS, "shard")
        .groupBy(*_NODE_KEYS, "shard")
        .agg(*aggregates)
    )
    return adjacency.sortWithinPartitions(
        *_NODE_KEYS, "shard"
    ), materialize_lookup_table(degrees.where("n_shards > 1").drop("share"))


def _propagate_step(
    active_nodes: DataFrame, adjacency: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Run one iteration: each node keeps its accumulated `gain` and sends its `arrived` mass to its neighbours."""
    shards = F.explode(F.sequence(F.lit(0), F.coalesce("n_shards", F.lit(1)) - 1))
    node_shards = skew_join(active_nodes, hubs, _NODE_KEYS, "left").withColumn(
        "shard", shards
    )
    targets = F.coalesce(F.when(F.col("arrived") > 0, F.col("neighbours")), F.array())
    receivers = F.posexplode(F.array_prepend(targets, F.col("host"))).alias(
        "place", "receiver"
    )
    contribution = F.when(
        F.col("place") > 0, F.col("arrived") * F.col("share")
    ).otherwise(0.0)
    retained_gain = F.when(
        F.col("place") + F.col("shard") == 0, F.col("gain")
    ).otherwise(0.0)
    return (
        node_shards.join(adjacency.hint("merge"), [*_NODE_KEYS, "shard"], "left")
        .select("*", receivers)
        .groupBy("kind", F.col("receiver").alias("host"))
        .agg(
            F.sum(retained_gain + contribution).alias("gain"),
            F.sum(contribution).alias("arrived"),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching `rule` and its `verdict`. Rules are pre-aggregated by host so pages need only one join."""
    rule_name = F.concat(_ascii_lower(F.col("host")), "path")
    ranked_rule = F.struct(
        F.length(rule_name).alias("length"), "verdict", "path", rule_name.alias("rule")
    ).alias("ranked")
    domain_rules = rules.select("verdict", "host", "path").dropna()
    domain_rules = domain_rules.select(
        _ascii_lower(F.col("host")).alias("domain"), ranked_rule
    )
    max_labels = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    label_counts = F.sequence(F.lit(1), F.lit(max_labels))
    domains = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    host_domains = (
        urls.select("host")
        .distinct()
        .select("host", F.explode(F.array_distinct(domains)).alias("domain"))
    )
    sorted_rules = F.sort_array(F.collect_set("ranked"), asc=False).alias("rules")
    host_rules = materialize_lookup_table(
        skew_join(host_domains, domain_rules, "domain")
        .groupBy("host")
        .agg(sorted_rules)
    )
    best_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    ).alias("winner")
    urls_with_rules = skew_join(urls, host_rules, "host", "left").select(
        *urls.columns, best_match
    )
    return urls_with_rules.select(*urls.columns, "winner.rule", "winner.verdict")
