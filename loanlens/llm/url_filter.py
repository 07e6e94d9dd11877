"""URL filtering with explicit rules and association rules mined from labels by FP-growth.

Uses only built-in Spark expressions and MLlib, so no rows are processed in Python.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_sort,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    forall,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from loanlens.operators.joins import fits_broadcast, lookup
from loanlens.sources.storage import checkpoint, stage_as_parquet

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class _RuleThresholds:
    """Thresholds on ``n`` and ``n_blocked`` for an itemset of ``length`` tokens to be a rule."""

    least: float
    min_confidence: float
    significance: float | None
    base_rate: float
    n_tokens: int

    def is_rule(self, length: Column) -> Column:
        """Check the support, confidence and significance thresholds.

        By the Chernoff bound, the counts occur by chance with probability at most
        ``exp(-evidence)``.
        """
        n_blocked = col("n_blocked")
        n_clean = col("n") - col("n_blocked")
        confidence = n_blocked / col("n")
        meets_thresholds = (n_blocked >= self.least) & (
            confidence >= self.min_confidence
        )
        if self.significance is None:
            return meets_thresholds
        evidence = sum(
            coalesce(n * log(try_divide(n, col("n") * expected_rate)), lit(0.0))
            for n, expected_rate in (
                (n_blocked, self.base_rate),
                (n_clean, 1 - self.base_rate),
            )
        )
        return (
            meets_thresholds
            & (confidence > self.base_rate)
            & (evidence >= self._evidence_needed(length))
        )

    def blocked_needed(self, length: int) -> float:
        """Return a lower bound on the blocked URL count of any rule of ``length`` or more tokens.

        The bound holds even if the rule matches no clean URLs.
        """
        if self.significance is None:
            return self.least
        if not 0 < self.base_rate < 1:
            return math.inf
        return max(
            self.least, self._evidence_needed(length) // -math.log(self.base_rate)
        )

    def _evidence_needed(self, length: int | Column) -> float | Column:
        """Return the evidence threshold, corrected for multiple testing.

        Each length gets half the error budget of the previous one, split across its itemsets.
        """
        return length * math.log(2 * max(self.n_tokens, 1)) - math.log(
            self.significance
        )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize host, path and query into distinct words such as ``host:shop``, ignoring numbers."""

    def tokenize(group: int, prefix: str) -> Column:
        words = regexp_extract_all(lower(_part(url, group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def apply_explicit_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each page against explicit host and path rules.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the
    longer host, then to ``block``. Rules containing a null are ignored. A null URL, or one without
    ``://``, has an empty host and path. Rows are deduplicated and URLs are never truncated. Empty
    input gives empty output, and extra columns are ignored regardless of their names.
    """
    rules = rules.select(
        col("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    rules = checkpoint(rules.dropna())
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = col("url")
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    candidates = parsed.withColumn("domain", explode(array_distinct(domains)))
    candidates = lookup(candidates, rules, ["domain"], small=fits_broadcast(rules))
    rule = concat("domain", "prefix")
    precedence = struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    best_match = F.max(when(startswith("path", "prefix"), precedence)).alias("best")
    matched = candidates.groupBy(*parsed.columns).agg(best_match)
    return matched.select(*parsed.columns, "best.rule", "best.verdict")


def label_by_keywords(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Derive ``url`` and ``blocked`` for unlabelled pages from rule verdicts and host keywords."""
    has_keyword = arrays_overlap(
        url_tokens(col("url")), lit([f"host:{x}" for x in keywords])
    )
    return pages.select(
        "url", (has_keyword | col("verdict").eqNullSafe("block")).alias("blocked")
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 3,
    max_tokens: int = 8,
    significance: float | None = 0.05,
) -> DataFrame:
    """Mine association rules of the form "a URL containing all these tokens is blocked".

    Returns each rule's ``tokens``, ``support`` and ``confidence``. ``labelled`` has ``url`` and
    ``blocked``; rows with a null are dropped and duplicates count once. An itemset is a rule if:

    * it occurs in at least ``min_support`` of the blocked URLs, and in at least ``min_urls`` of them
    * at least ``min_confidence`` of the URLs containing it are blocked
    * it is statistically significant: random labels yield any rule at all with probability at most
      ``significance``
    * it is minimal: no proper subset is a rule

    Tokens that occur in exactly the same URLs form an equivalence class. ``tokens`` holds the
    alphabetically first member of each class, and ``alike`` lists all its interchangeable members.

    The result does not depend on ``max_tokens``. FP-growth generates candidates from baskets of up
    to that many tokens. Longer baskets have too many subsets to enumerate, so their itemsets are
    extended level by level and pruned once they cannot become a rule. Every candidate is then
    counted over all labelled URLs. Longer rules need more blocked URLs to be significant, which
    ends the search early; with ``significance=None`` the cost is exponential in the number of
    independent frequent tokens in a URL. Empty input gives no rules, and extra columns are ignored
    regardless of their names.
    """
    urls = _repartition_by_key(_known(labelled), "url")
    urls = checkpoint(urls.withColumn("found", url_tokens(col("url"))))
    n_urls, n_blocked = urls.agg(*_count_aggregates()).first()
    min_count = max(min_urls, min_support * n_blocked)
    tokens = urls.select("url", "blocked", explode("found").alias("token"))
    frequent_tokens = checkpoint(_collapse_equivalent_tokens(tokens, min_count))
    base_rate = n_blocked / max(n_urls, 1)
    thresholds = _RuleThresholds(
        min_count, min_confidence, significance, base_rate, frequent_tokens.count()
    )
    small = fits_broadcast(frequent_tokens)

    # A token that is a rule on its own is in no other minimal rule, so drop it from the baskets.
    extendable_tokens = _filter_extendable_itemsets(
        frequent_tokens, thresholds, 1
    ).drop("alike")
    tokens_with_counts = lookup(
        tokens, extendable_tokens, ["token"], small=small
    ).dropna()
    rarest_first = sort_array(collect_list(struct("n", "token")))["token"].alias(
        "found"
    )
    baskets = tokens_with_counts.groupBy("url", "blocked").agg(rarest_first)
    baskets = checkpoint(baskets.drop("url").where(size("found") > 1))
    basket_counts = checkpoint(
        _repartition_by_key(baskets.groupBy("found").agg(*_count_aggregates()), "found")
    )

    # A rule either occurs in a long blocked basket or gets all its support from the short ones.
    short_baskets = baskets.where(col("blocked") & (size("found") <= max_tokens))
    fp_support = min(
        (thresholds.blocked_needed(2) - 0.5) / max(short_baskets.count(), 1), 1.0
    )
    itemsets = (
        FPGrowth(itemsCol="found", minSupport=max(fp_support, 0.0))
        .fit(short_baskets)
        .freqItemsets
    )
    candidates = itemsets.select("items").where(size("items") > 1)
    for level_rules in _mine_rules_levelwise(
        basket_counts, extendable_tokens, thresholds, max_tokens
    ):
        candidates = candidates.union(level_rules)
    candidates = candidates.select(array_sort("items").alias("tokens"))

    # Index each rule by its rarest token to minimize the number of URLs it is compared with.
    exploded = lookup(
        candidates.withColumn("token", explode("tokens")),
        extendable_tokens,
        ["token"],
        small=small,
    )
    rule_index = exploded.groupBy("tokens").agg(
        F.min(struct("n", "token"))["token"].alias("token")
    )
    matches = _match_rules(basket_counts, checkpoint(rule_index)).where("fits")
    candidate_counts = matches.groupBy("tokens", "token").agg(*_sum_aggregates())
    singletons = frequent_tokens.select(
        array("token").alias("tokens"), "token", "n", "n_blocked"
    )
    rules = candidate_counts.unionByName(singletons).where(
        thresholds.is_rule(size("tokens"))
    )
    support = (col("n_blocked") / n_blocked).alias("support")
    confidence = (col("n_blocked") / col("n")).alias("confidence")
    rules = checkpoint(rules.select("tokens", "token", support, confidence))
    rule_pairs = _match_rules(rules.select(col("tokens").alias("found")), rules)
    redundant = (
        rule_pairs.where("fits AND size(tokens) < size(found)")
        .select("found")
        .toDF("tokens")
    )
    minimal_rules = rules.join(redundant, "tokens", "left_anti")
    return checkpoint(
        _with_equivalent_tokens(minimal_rules, frequent_tokens, small=small)
    )


def assign_url_verdicts(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Assign final verdicts to the output of ``apply_explicit_rules``.

    An explicit rule's ``verdict`` takes precedence. Otherwise it is ``block`` if a mined rule
    matches and ``allow`` if none does. Adds the matching ``mined_rule`` with the highest
    ``confidence``, written with the URL's own tokens; ties go to the alphabetically last rule.
    Empty input gives empty output. With no mined rules, every page without an explicit rule is
    allowed.
    """
    page_columns = "page_id", "url", "host", "path", "rule", "verdict"
    mined_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    matched = _with_most_confident_rule(pages.select(*page_columns), mined_rules)
    return matched.withColumn("verdict", coalesce("verdict", mined_verdict)).drop("url")


def evaluate_rules(labelled: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``n_blocked``, ``n_flagged``, ``precision`` and ``recall``.

    ``labelled`` is cleaned as in ``mine_block_rules`` and should contain URLs held out from
    mining. A ratio with a zero denominator is null.
    """
    is_flagged = col("mined_rule").isNotNull()
    true_positives = count_if(is_flagged & col("blocked"))
    return _with_most_confident_rule(_known(labelled), mined_rules).agg(
        *_count_aggregates(),
        count_if(is_flagged).alias("n_flagged"),
        try_divide(true_positives, count_if(is_flagged)).alias("precision"),
        try_divide(true_positives, count_if("blocked")).alias("recall"),
    )


def _known(labelled: DataFrame) -> DataFrame:
    return labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce partitions.

    URL rows are small but expensive to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _count_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n"), count_if("blocked").alias("n_blocked")


def _sum_aggregates() -> tuple[Column, Column]:
    return F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked")


def _collapse_equivalent_tokens(tokens: DataFrame, min_count: float) -> DataFrame:
    """Count frequent tokens, keeping one representative of those that occur in the same URLs.

    ``alike`` lists the equivalent tokens. URL sets are compared by their counts and a 128-bit
    fingerprint.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "url", "blocked")) for seed in (1, 2))
    counts = tokens.groupBy("token").agg(
        *_count_aggregates(), array(*hashes).alias("fingerprint")
    )
    by_url_set = counts.where(col("n") >= min_count).groupBy(
        "n", "n_blocked", "fingerprint"
    )
    classes = by_url_set.agg(sort_array(collect_list("token")).alias("alike"))
    return classes.select(array_min("alike").alias("token"), "n", "n_blocked", "alike")


def _filter_extendable_itemsets(
    itemsets: DataFrame, thresholds: _RuleThresholds, length: int
) -> DataFrame:
    """Keep the itemsets that are not rules yet but could be part of a longer rule."""
    has_support = col("n_blocked") >= thresholds.blocked_needed(length + 1)
    return itemsets.where(has_support & ~thresholds.is_rule(lit(length)))


def _mine_rules_levelwise(
    baskets: DataFrame,
    extendable_tokens: DataFrame,
    thresholds: _RuleThresholds,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` of rules that occur in long blocked baskets, one length at a time.

    An itemset is extended while it can be part of a rule and each of its tokens excludes at least
    one clean URL. If a token excludes none, any rule would be at least as good without it.

    Extendable itemsets are the nodes of a prefix tree. Each basket traverses it with one join per
    level, carrying its remaining tokens, so it only visits itemsets that it contains.
    """
    baskets = baskets.withColumn(
        "long", (size("found") > max_tokens) & (col("n_blocked") > 0)
    )
    if baskets.where("long").isEmpty():
        return
    n_clean = col("n") - col("n_blocked")
    exploded_subsets = explode(transform("tokens", lambda x: array_remove("tokens", x)))
    exploded_tokens = posexplode("found").alias("at", "token")
    suffix = F.slice("found", col("at") + 2, size("found")).alias("found")
    root = lit(-1).cast("long").alias("parent")
    edge_keys = ["parent", "token"]
    frontier = baskets.select("*", root, exploded_tokens)
    level = extendable_tokens.select("*", root, array("token").alias("tokens"))
    length = 1
    while True:
        level = stage_as_parquet(
            level.withColumn("node", monotonically_increasing_id()), "url-rules"
        )
        yield level.where(thresholds.is_rule(lit(length))).select("tokens")
        extendable = _filter_extendable_itemsets(level, thresholds, length)
        if extendable.isEmpty():
            return
        length += 1
        edges = extendable.select(*edge_keys, "node")
        matched = lookup(frontier, edges, edge_keys, small=fits_broadcast(edges)).where(
            "node IS NOT NULL"
        )
        frontier = matched.select(
            col("node").alias("parent"), "n", "n_blocked", "long", suffix
        )
        frontier = frontier.select("*", exploded_tokens)
        counts = frontier.groupBy(*edge_keys).agg(
            *_sum_aggregates(), bool_or("long").alias("long")
        )
        counts = counts.where("long").where(
            col("n_blocked") >= thresholds.blocked_needed(length)
        )
        candidates = counts.join(
            extendable.selectExpr("node AS parent", "tokens"), "parent"
        )
        candidates = candidates.withColumn(
            "tokens", array_append("tokens", col("token"))
        )
        subsets = extendable.select(
            col("tokens").alias("part"), n_clean.alias("part_clean")
        )
        subset_pairs = candidates.withColumn("part", exploded_subsets).join(
            subsets, "part"
        )
        more_selective = subset_pairs.where(n_clean < col("part_clean"))
        level = more_selective.groupBy(*edge_keys, "tokens", "n", "n_blocked").count()
        level = level.where(col("count") == length)


def _with_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, *, small: bool
) -> DataFrame:
    """Add ``alike``, which holds the equivalence class of each of a rule's tokens."""
    classes = frequent_tokens.select(col("token").alias("member"), "alike")
    exploded = lookup(
        rules.withColumn("member", explode("tokens")), classes, ["member"], small=small
    )
    return exploded.groupBy(*rules.columns).agg(
        sort_array(collect_list("alike")).alias("alike")
    )


def _with_most_confident_rule(df: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Deduplicate rows and add the best ``mined_rule`` matching ``url`` and its ``confidence``."""
    classes = mined_rules.select(explode("alike").alias("alike")).distinct()
    members = classes.select(
        col("alike")[0].alias("token"), explode("alike").alias("word")
    )
    members = checkpoint(members)
    words = df.withColumn("word", explode_outer(url_tokens(col("url"))))
    words = lookup(words, members, ["word"], small=fits_broadcast(members))
    token_word_pairs = collect_set(
        when(col("token").isNotNull(), struct("token", "word"))
    )
    tokenized = words.groupBy(*df.columns).agg(token_word_pairs.alias("used"))
    matched = _match_rules(
        tokenized.withColumn("found", array_distinct("used.token")), mined_rules
    )

    def get_original_word(token: Column) -> Column:
        return array_min(F.filter("used", lambda x: x["token"] == token))["word"]

    rule_text = array_join(
        sort_array(transform("tokens", get_original_word)), " "
    ).alias("mined_rule")
    best_match = F.max(when(col("fits"), struct("confidence", rule_text))).alias(
        "surest"
    )
    aggregated = matched.groupBy(*df.columns).agg(best_match)
    return aggregated.select(*df.columns, "surest.mined_rule", "surest.confidence")


def _match_rules(df: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each token in ``found`` to the rule index; ``fits`` if all the rule's tokens occur."""
    probes = df.withColumn("token", explode_outer("found"))
    probes = lookup(probes, rule_index, ["token"], small=fits_broadcast(rule_index))
    return probes.withColumn(
        "fits", forall("tokens", lambda x: array_contains("found", x))
    )
