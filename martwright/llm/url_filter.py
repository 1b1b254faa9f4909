"""URL classification by allow/block list, falling back to association rules mined from labels.

FP-growth finds URL token combinations associated with the ``block`` label. Rules with enough support
and confidence are kept unless a simpler rule subsumes them, and are matched through an inverted index
on each rule's rarest token. Both rule sets are DataFrames and can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from martwright.llm.corpus import temp_column_name
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df

LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = (
    "tokens array<string>, rarest string, support double, confidence double"
)

# Words that mark a host as gambling, drug or advertising spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)

_BLOCK_LABEL = "label:block"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Extract the distinct words in a URL's host, path and query keys, each prefixed with its URL part."""
    query = regexp_extract(coalesce(url, lit("")), r"^[^?#]*\?([^#]*)", 1)
    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "key": regexp_replace(query, "=[^&]*", ""),
    }

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*(tokenize_part(prefix, part) for prefix, part in parts.items()))
    )


def _distinct_urls(pages: DataFrame, url: str) -> DataFrame:
    return pages.select(col(url).alias("url")).dropna().distinct()


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``listed`` verdict for each matched ``url``."""
    rules = listed_rules.dropna(subset=["host", "path", "verdict"]).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        "path",
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    probes = urls.withColumn("host", url_host(col("url")))
    probes = probes.select("url", explode(array_distinct(domains)).alias("domain"))
    matches = skew_join(probes, rules.distinct(), ["domain"])
    matches = matches.filter(url_path(col("url")).startswith(col("path")))
    rule = concat("domain", "path")
    sort_key = struct(length(rule), col("verdict").alias("listed"), rule.alias("rule"))
    return (
        matches.groupBy("url")
        .agg(F.max(sort_key).alias("best"))
        .select("url", "best.rule", "best.listed")
    )


def generate_weak_labels(
    pages: DataFrame,
    listed_rules: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    url: str = "url",
) -> DataFrame:
    """Generate a heuristic ``blocked`` label for each distinct ``url`` in an unlabelled crawl.

    A matching listed rule takes precedence. Otherwise a URL is blocked if a host token is in ``spam_words``.
    """
    urls = _distinct_urls(pages, url)
    is_spam = arrays_overlap(
        url_tokens(col("url")), lit([f"host:{word}" for word in spam_words])
    )
    blocked = coalesce(col("listed") == "block", is_spam).alias("blocked")
    return urls.join(_match_listed_rules(urls, listed_rules), "url", "left").select(
        "url", blocked
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_urls: int = 5,
) -> DataFrame:
    """Mine rules (``MINED_RULES_SCHEMA``) from ``url`` and boolean ``blocked``, ignoring rows with nulls.

    URLs are deduplicated and count as blocked if any of their labels is true. The blocked URLs that
    match a rule must number at least ``min_urls`` and make up at least ``min_support`` of all URLs.

    Tokens that occur in exactly the same URLs, such as those from one site template, are merged into
    one item, and an item that is a rule on its own is not combined with others. Both optimizations avoid
    exponentially many subsets in FP-growth without affecting support, confidence or verdicts.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("bad"))
    )
    baskets = materialize(
        urls.select("url", "bad", url_tokens(col("url")).alias("tokens"))
    )
    n_urls = baskets.count()
    min_count = max(min_urls, min_support * n_urls)
    if min_count > n_urls:
        return create_local_df(labelled.sparkSession, [], MINED_RULES_SCHEMA)

    postings = baskets.select("url", "bad", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("urls"),
        count_if("bad").alias("bad"),
        bit_xor(xxhash64("url")).alias("id"),
    )
    is_standalone_rule = (col("bad") / col("urls") >= min_confidence).alias("decisive")
    equivalent_tokens = token_stats.filter(col("bad") >= min_count).groupBy(
        "urls", "id", is_standalone_rule
    )
    items = equivalent_tokens.agg(
        array_join(sort_array(collect_list("token")), " ").alias("item")
    )
    items = materialize(
        items.drop("id").withColumn("token", substring_index("item", " ", 1))
    )

    standalone_item = when(col("decisive"), col("item")).alias("alone")
    grouped_items = skew_join(postings, items, ["token"]).groupBy(
        "url", "bad", standalone_item
    )
    label = array_repeat(lit(_BLOCK_LABEL), col("bad").cast("int"))
    transactions = grouped_items.agg(concat(collect_list("item"), label).alias("items"))
    transactions = materialize(transactions.select("items"))
    if not (n_transactions := transactions.count()):
        return create_local_df(labelled.sparkSession, [], MINED_RULES_SCHEMA)
    n_partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    miner = FPGrowth(
        minSupport=(min_count - 1e-6) / n_transactions,
        minConfidence=min_confidence,
        numPartitions=n_partitions,
    )
    rules = miner.fit(transactions).associationRules.filter(
        col("consequent") == lit([_BLOCK_LABEL])
    )
    support = (col("support") * n_transactions / n_urls).alias("support")
    rules = materialize(
        rules.select(sort_array("antecedent").alias("items"), support, "confidence")
    )
    return materialize(_with_rarest_token(_filter_minimal_rules(rules), items))


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop redundant rules, where removing one item yields another existing rule."""
    subsets = rules.select("items", explode("items").alias("item"))
    subsets = subsets.select("items", array_remove("items", col("item")).alias("rest"))
    redundant = skew_join(subsets, rules.select(col("items").alias("rest")), ["rest"])
    return rules.join(redundant, "items", "left_anti")


def _with_rarest_token(rules: DataFrame, items: DataFrame) -> DataFrame:
    rule_items = skew_join(rules.withColumn("item", explode("items")), items, ["item"])
    tokens = sort_array(split(array_join("items", " "), " ")).alias("tokens")
    rarest_token = F.min(struct("urls", "token"))["token"].alias("rarest")
    grouped = rule_items.groupBy(tokens, "support", "confidence").agg(rarest_token)
    return grouped.select("tokens", "rarest", "support", "confidence")


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """For each ``url``, return the highest-``confidence`` ``mined_rule`` whose tokens are all present."""
    probes = urls.withColumn("own", url_tokens(col("url"))).withColumn(
        "rarest", explode("own")
    )
    matches = skew_join(probes, mined_rules, ["rarest"]).filter(
        "size(array_except(tokens, own)) = 0"
    )
    sort_key = struct(
        "confidence", "support", array_join("tokens", " & ").alias("mined_rule")
    )
    best_matches = matches.groupBy("url").agg(F.max(sort_key).alias("best"))
    return best_matches.select("url", "best.mined_rule", "best.confidence")


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url: str = "url",
    output: str = "judgement",
) -> DataFrame:
    """Add an ``output`` struct with ``host``, ``path``, the listed ``rule`` and ``verdict``.

    A listed rule matches its host and all subdomains by path prefix. The longest match wins, and ties
    go to ``block``. If none matches, a URL is blocked when a mined rule does; the highest-confidence
    match is reported as ``mined_rule`` with its ``confidence``. A null URL, or one without ``://``, has
    an empty host and path. Null URLs are allowed.
    """
    urls = materialize(_distinct_urls(pages, url))
    join_key = temp_column_name()
    match_col = temp_column_name()
    matches = _match_listed_rules(urls, listed_rules).join(
        _match_mined_rules(urls, mined_rules), "url", "full"
    )
    matches = matches.select(
        col("url").alias(join_key), struct(*matches.columns[1:]).alias(match_col)
    )
    mined_verdict = when(col(match_col)["mined_rule"].isNull(), "allow").otherwise(
        "block"
    )
    classification = struct(
        url_host(col(url)).alias("host"),
        url_path(col(url)).alias("path"),
        col(match_col)["rule"].alias("rule"),
        coalesce(col(match_col)["listed"], mined_verdict).alias("verdict"),
        col(match_col)["mined_rule"].alias("mined_rule"),
        col(match_col)["confidence"].alias("confidence"),
    )
    joined = skew_join(
        pages.withColumn(join_key, col(url)), matches, [join_key], "left"
    )
    return joined.withColumn(output, classification).drop(join_key, match_col)
