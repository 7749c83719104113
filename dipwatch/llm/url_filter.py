"""Classify URLs with host and path allow/block lists, falling back to association rules mined from labelled URLs."""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, broadcast_if_small, deduplicate_by_id

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "tokens array<string>, verdict string, support long, confidence double"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds and search limits for association rule mining.

    A rule has at most ``max_rule_tokens`` tokens. It must hold for at least a ``min_support`` fraction of the labelled
    URLs and at least ``min_urls`` of them, with a confidence of at least ``min_confidence``. Mining samples about
    ``max_urls`` labelled rows and uses all their tokens. FP-growth enumerates every subset of a frequent URL's tokens,
    so itemsets in URLs with more than ``tokens_per_url`` frequent tokens are counted directly instead. That threshold
    affects performance only, never the mined rules.
    """

    min_support: float = 0.001
    min_urls: int = 10
    min_confidence: float = 0.8
    max_rule_tokens: int = 3
    tokens_per_url: int = 12
    max_urls: int = 2_000_000


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:casino``. Numbers are dropped as uninformative."""

    def prefixed_tokens(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            prefixed_tokens("host", url_host(url)),
            prefixed_tokens("path", url_path(url)),
            prefixed_tokens("query", query),
        )
    )


def mine_url_rules(
    labelled_df: DataFrame, settings: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine token itemsets that predict ``blocked`` from rows of ``page_id``, ``url`` and ``blocked``.

    Returns one row per rule: sorted ``tokens``, ``verdict``, ``support`` (the number of URLs it classifies correctly),
    ``confidence`` and ``index_token`` (its rarest token). A rule is pruned if removing a token does not lower its
    confidence. Unlabelled rows are ignored, and too few rows yield no rules. Ids are handled as in
    ``deduplicate_by_id``.
    """
    spark = labelled_df.sparkSession
    urls = deduplicate_by_id(
        labelled_df.select("page_id", "url", "blocked"), "page_id", "url"
    ).where("blocked IS NOT NULL")
    with Workspace(spark, "url-rules") as workspace:
        urls = workspace.save(urls)
        sample = urls.where(
            F.pmod(F.xxhash64("page_id"), F.lit(max(urls.count(), 1)))
            < settings.max_urls
        )
        min_count = max(
            settings.min_urls, math.ceil(settings.min_support * sample.count()), 1
        )
        page_tokens = sample.select(
            "page_id", "blocked", F.explode(url_tokens(F.col("url"))).alias("token")
        )
        token_counts = page_tokens.groupBy("token").agg(F.count("*").alias("urls"))
        frequent_tokens = broadcast_if_small(
            workspace.save(token_counts.where(F.col("urls") >= min_count)),
            F.octet_length("token"),
        )
        baskets = workspace.save(
            _build_baskets(
                page_tokens.join(frequent_tokens, "token"), settings.tokens_per_url
            )
        )
        rules = _mine_fp_growth_rules(
            workspace, baskets.where("NOT wide"), min_count, settings.max_rule_tokens
        )
        if not baskets.where("wide").isEmpty():
            itemset_counts = _count_wide_itemsets(
                workspace, baskets, min_count, settings.max_rule_tokens
            )
            rules = _filter_uncounted_rules(rules, itemset_counts).unionByName(
                _rules_from_counts(itemset_counts, min_count)
            )
        rules = _prune_redundant_rules(
            rules.where(F.col("confidence") >= settings.min_confidence)
        )
        tokens_by_rule = (
            rules.withColumn("token", F.explode("tokens"))
            .join(frequent_tokens, "token")
            .groupBy(*rules.columns)
        )
        return workspace.keep(
            tokens_by_rule.agg(
                F.min_by("token", F.struct("urls", "token")).alias("index_token")
            )
        )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest match wins, with ties broken by the longer host and then in favour of ``block``. If none
    matches, the mined rule with the highest confidence applies, with ties broken by higher support and then in favour
    of ``block``. URLs that match no rule are allowed.

    Returns one row per page: ``page_id``, ``host``, ``path``, the listed ``rule``, the ``verdict``, and ``mined_rule``
    with its ``confidence`` if a mined rule was applied. A null URL, or one without ``://``, has an empty host and path.
    Long URLs are not truncated. Listed rules containing nulls are ignored. Ids are handled as in ``deduplicate_by_id``,
    other columns are ignored, and empty input produces empty output.
    """
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url")
    with Workspace(pages.sparkSession, "url-verdicts") as workspace:
        url = F.col("url")
        parsed_urls = workspace.save(
            urls.withColumns(
                {"host": url_host(url), "path": url_path(url), "held": url_tokens(url)}
            )
        )
        listed_matches = _match_listed_rules(
            parsed_urls,
            workspace.save(listed_rules.select("host", "path", "verdict").dropna()),
        )
        joined = parsed_urls.join(listed_matches, "page_id", "left").join(
            _match_mined_rules(parsed_urls, mined_rules), "page_id", "left"
        )
        fallback_rule = F.when(F.col("listed").isNull(), F.col("mined"))
        return workspace.keep(
            joined.select(
                "page_id",
                "host",
                "path",
                "listed.rule",
                F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias(
                    "verdict"
                ),
                F.array_join(fallback_rule["tokens"], " ").alias("mined_rule"),
                fallback_rule["confidence"].alias("confidence"),
            )
        )


def _build_baskets(page_tokens: DataFrame, max_basket_size: int) -> DataFrame:
    """Collect each URL's label and sorted ``tokens``, flagging baskets larger than ``max_basket_size`` as ``wide``."""
    urls = page_tokens.groupBy("page_id", "blocked").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return urls.select(
        "tokens", "blocked", (F.size("tokens") > max_basket_size).alias("wide")
    )


def _mine_fp_growth_rules(
    workspace: Workspace, baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Mine rules from the baskets with FP-growth. Verdict items contain no colon, so they cannot collide with tokens."""
    spark = baskets.sparkSession
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return spark.createDataFrame([], _RULES_SCHEMA)
    items = F.array_append(
        "tokens", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    ).alias("items")
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    return _rules_from_itemsets(
        workspace.save(
            fp_growth.fit(baskets.select(items)).freqItemsets.where(
                F.size("items") <= max_tokens + 1
            )
        )
    )


def _count_wide_itemsets(
    workspace: Workspace, baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Find the frequent itemsets that occur in a wide basket, counting each over all baskets.

    As in Apriori, itemsets grow one token at a time and only frequent ones are extended, since a superset cannot be
    more frequent. ``final`` itemsets are not extended either: all their URLs share a label, or they match the same URLs
    without their last token. Any rule extending them would be pruned, so stopping early avoids enumerating every token
    triple for duplicates of one long URL.
    """
    distinct_baskets = baskets.groupBy(F.col("tokens").alias("held"), "wide").agg(
        F.count("*").alias("matched"), F.count_if("blocked").alias("n_blocked")
    )
    # Repartition explicitly: baskets are much smaller than their itemsets, so tasks must not be sized by input bytes.
    repartitioned = workspace.save(distinct_baskets).repartition(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "held"
    )
    initial_columns = {
        "tokens": F.array().cast("array<string>"),
        "passed": F.lit(0),
        "matched_before": F.lit(0),
    }
    frontier = repartitioned.withColumns(initial_columns)
    levels = []
    for _ in range(max_tokens):
        next_tokens = F.posexplode(
            F.slice("held", F.col("passed") + 1, F.size("held"))
        ).alias("skipped", "token")
        extended_columns = {
            "tokens": F.array_append("tokens", F.col("token")),
            "passed": F.expr("passed + skipped + 1"),
        }
        candidates = (
            frontier.select("*", next_tokens)
            .withColumns(extended_columns)
            .drop("skipped", "token")
        )
        itemset_counts = candidates.groupBy("tokens", "matched_before").agg(
            F.sum("matched").alias("matched"),
            F.sum("n_blocked").alias("n_blocked"),
            F.bool_or("wide").alias("wide"),
        )
        frequent_itemsets = itemset_counts.where(
            F.col("wide") & (F.col("matched") >= min_count)
        )
        is_final = "n_blocked IN (0, matched) OR matched = matched_before AS final"
        levels.append(
            workspace.save(
                frequent_itemsets.selectExpr("tokens", "matched", "n_blocked", is_final)
            )
        )
        prefixes = (
            levels[-1]
            .where("NOT final")
            .selectExpr("tokens", "matched AS matched_before")
        )
        frontier = candidates.drop("matched_before").join(
            broadcast_if_small(prefixes, _estimate_token_bytes()), "tokens"
        )
    return reduce(DataFrame.union, levels)


def _estimate_token_bytes() -> Column:
    return 2 * F.octet_length(F.array_join("tokens", " " * 16))


def _filter_uncounted_rules(rules: DataFrame, itemset_counts: DataFrame) -> DataFrame:
    """Keep the rules whose itemset is not in ``itemset_counts`` and does not extend a ``final`` itemset."""
    prefix = F.explode(
        F.transform("tokens", lambda _, i: F.slice("tokens", 1, i + 1))
    ).alias("stem")
    final_extensions = rules.select("tokens", prefix).join(
        itemset_counts.where("final").selectExpr("tokens AS stem"), "stem"
    )
    return rules.join(
        final_extensions.select("tokens").union(itemset_counts.select("tokens")),
        "tokens",
        "left_anti",
    )


def _rules_from_counts(itemset_counts: DataFrame, min_count: int) -> DataFrame:
    unpivot_expr = f"stack(2, '{BLOCK}', n_blocked, '{ALLOW}', matched - n_blocked) AS (verdict, support)"
    rules = itemset_counts.selectExpr("tokens", "matched", unpivot_expr).where(
        F.col("support") >= min_count
    )
    return rules.selectExpr(
        "tokens", "verdict", "support", "support / matched AS confidence"
    )


def _rules_from_itemsets(itemsets: DataFrame) -> DataFrame:
    verdicts = F.array(F.lit(ALLOW), F.lit(BLOCK))
    split_itemsets = itemsets.select(
        F.array_sort(F.array_except("items", verdicts)).alias("tokens"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        F.col("freq").alias("support"),
    )
    antecedent_counts = split_itemsets.where("verdict IS NULL").select(
        "tokens", F.col("support").alias("matched")
    )
    rules = split_itemsets.where("verdict IS NOT NULL").join(
        antecedent_counts, "tokens"
    )
    return rules.select(
        "tokens",
        "verdict",
        "support",
        (F.col("support") / F.col("matched")).alias("confidence"),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    token_subset = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    general_rules = rules.select(
        F.col("tokens").alias("shorter"),
        "verdict",
        F.col("confidence").alias("general"),
    )
    rule_pairs = rules.withColumn("shorter", token_subset).join(
        general_rules, ["shorter", "verdict"]
    )
    redundant_rules = rule_pairs.where("general >= confidence").select(
        "tokens", "verdict"
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")


def _match_listed_rules(parsed_urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Find each page's best listed rule by joining on host suffixes, up to the maximum label count of any rule."""
    rules = listed_rules.select(
        url_host(F.concat(F.lit("://"), "host")).alias("ending"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    depth = F.explode(
        F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth)))
    )
    host_suffixes = parsed_urls.withColumn("depth", depth).withColumn(
        "ending", F.expr("substring_index(host, '.', -depth)")
    )
    rule_name = F.concat("ending", "prefix")
    host_matches = host_suffixes.join(
        broadcast_if_small(rules, F.octet_length(rule_name)), "ending"
    )
    priority = F.struct(
        F.length(rule_name), F.length("ending"), "verdict", rule_name.alias("rule")
    )
    return (
        host_matches.where(F.startswith("path", "prefix"))
        .groupBy("page_id")
        .agg(F.max(priority).alias("listed"))
    )


def _match_mined_rules(parsed_urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Find each page's best mined rule using an inverted index keyed only on each rule's rarest token."""
    index = broadcast_if_small(mined_rules, _estimate_token_bytes())
    candidates = parsed_urls.select(
        "page_id", "held", F.explode("held").alias("index_token")
    ).join(index, "index_token")
    matches = candidates.where(F.size(F.array_except("tokens", "held")) == 0)
    return matches.groupBy("page_id").agg(
        F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("mined")
    )
