"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical features.

The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path runs
from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

Rules and trees are column expressions. Host suffix statistics are a materialised table, which
Spark broadcasts if it is small enough, making classification a single pass with no shuffle.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from bookmart.llm.boosting import BoostedTrees, BoostingConfig, train_trees
from bookmart.operators.joins import lookup
from bookmart.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, advertising and similar sites, matched as whole words in the host.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _match_count_sql(column: str, pattern: str) -> str:
    return f"regexp_count({column}, '{pattern}')"


def _entropy_sql(column: str) -> str:
    """Build a SQL expression for the Shannon entropy of `column`, in bits per character."""
    frequency = f"1 - length(replace({column}, c)) / greatest(length({column}), 1)"
    frequencies = f"transform(array_distinct(split({column}, '')), c -> {frequency})"
    return f"round(aggregate({frequencies}, 0D, (bits, p) -> bits - zeroifnull(p * log2(p))), 6)"


FEATURES = {
    "url_length": "length(url)",
    "url_entropy": _entropy_sql("url"),
    "digit_share": f"{_match_count_sql('url', '[0-9]')} / greatest(length(url), 1)",
    "host_length": "length(host)",
    "host_depth": _match_count_sql("host", "[^.]+"),
    "host_hyphens": _match_count_sql("host", "-"),
    "host_entropy": _entropy_sql("host"),
    "host_digit_share": f"{_match_count_sql('host', '[0-9]')} / greatest(length(host), 1)",
    "path_length": "length(path)",
    "path_depth": _match_count_sql("path", "[^/]+"),
    "parameters": _match_count_sql("query", "[^&]+"),
    "query_length": "length(query)",
    "suffix_length": "length(suffix)",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*+)$'))",
}
_SUFFIX_RATE_COLUMN = "suffix_block_rate"

# Pseudo-count that smooths suffix rates towards the overall rate, so rare suffixes do not overfit.
_PRIOR_EXAMPLES = 10


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """The boosted trees, the block rate per host `suffix`, and the overall block rate."""

    trees: BoostedTrees
    suffix_rates: DataFrame
    overall_rate: float


def build_seed_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build heuristic labels for an unreviewed crawl: each `url` with a `blocked` flag.

    A URL is blocked if its longest matching rule blocks it or its host contains one of the `spam_words`.
    """
    parsed_df = _parse_urls(pages.where("url IS NOT NULL"))
    is_blocked = _longest_matching_rule(rules)["verdict"].eqNullSafe(BLOCK)
    if spam_words:
        spam_pattern = "|".join(map(re.escape, spam_words))
        is_blocked |= col("host").rlike(f"(?<![a-z])({spam_pattern})(?![a-z])")
    return parsed_df.select("url", is_blocked.alias("blocked"))


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train on `url` and boolean `blocked` columns, fitting the trees on at most `max_examples` URLs.

    URLs are deduplicated and sampled by hash. Rows with nulls are dropped, and a URL with conflicting
    labels counts as blocked. Suffix rates are computed from all labelled URLs.
    """
    grouped_by_url = labelled_df.select("url", "blocked").dropna().groupBy("url")
    with workspace(labelled_df.sparkSession) as store:
        examples = store(grouped_by_url.agg(F.max("blocked").alias("blocked")))
        (overall_rate,) = examples.selectExpr("coalesce(avg(int(blocked)), 0D)").first()
        smoothed_count = count_if("blocked") + _PRIOR_EXAMPLES * overall_rate
        smoothed_rate = (smoothed_count / (count("*") + _PRIOR_EXAMPLES)).alias(
            _SUFFIX_RATE_COLUMN
        )
        suffix_rates = materialize(
            _parse_urls(examples, "blocked").groupBy("suffix").agg(smoothed_rate)
        )
        sample_df = _parse_urls(
            examples.orderBy(xxhash64("url"), "url").limit(max_examples), "blocked"
        )
        features_df = _with_url_features(sample_df, suffix_rates, overall_rate)
        trees = train_trees(
            features_df, [*FEATURES, _SUFFIX_RATE_COLUMN], "blocked", boosting
        )
    return UrlModel(trees, suffix_rates, overall_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, longest matching `rule`, `verdict` and `block_score`.

    The matching rule sets the verdict, with ties going to the first listed. If no rule matches, a URL
    is blocked when its score exceeds `threshold`. A null URL is scored as an empty string, and an
    unseen suffix uses the overall rate. Other columns are ignored, and duplicate rows are preserved.
    """
    features_df = _with_url_features(
        _parse_urls(pages, "page_id"), model.suffix_rates, model.overall_rate
    )
    scored_df = features_df.withColumns(
        {"fit": _longest_matching_rule(rules), "score": model.trees.probability()}
    )
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        "host",
        "path",
        col("fit.name").alias("rule"),
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        col("score").alias("block_score"),
    )


def _parse_urls(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = {"url": url, "host": host, "path": path, "query": query}
    parsed_df = pages.select(
        *passthrough_columns, *[part.alias(name) for name, part in parts.items()]
    )
    return parsed_df.withColumn("suffix", substring_index("host", ".", -1))


def _with_url_features(
    parsed_df: DataFrame, suffix_rates: DataFrame, overall_rate: float
) -> DataFrame:
    enriched_df = lookup(parsed_df, suffix_rates, ["suffix"]).fillna(
        overall_rate, _SUFFIX_RATE_COLUMN
    )
    return enriched_df.withColumns(
        {name: expr(feature) for name, feature in FEATURES.items()}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule as a struct, or null if none match."""
    host = concat(lit("."), "host")
    path = col("path")
    best_match = when(lit(False), expr("named_struct('name', '', 'verdict', '')"))
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path), rule_struct
        )
    return best_match
