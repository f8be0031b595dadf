"""Test URL classification. All URLs are synthetic."""

import math
from random import Random

import pytest

from bookmart.llm import queries, urls
from bookmart.llm.boosting import BoostingConfig, train_trees
from bookmart.llm.queries import URL_RULES
from tests.helpers import bag, get_executed_plan, create_df
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"

CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "https://example.org": ("example.org", "", None),
    "https://example.org?to=/es/": ("example.org", "", None),
    "https://example.org:80/es/": ("example.org:80", "/es/", None),
    "HTTP://WWW.Example.ORG/es/a?b#c": ("www.example.org", "/es/a", "example.org/es/"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "://example.org/en/12#/x": ("example.org", "/en/12", "example.org/en/1"),
    "x://É.com/de/\n://a.org/": ("É.com", "/de/\n://a.org/", "com/de/"),
    "x://com/fr/" + "a" * 100_000: ("com", "/fr/" + "a" * 100_000, "com/fr/"),
}


def generate_labelled_url(seed: int) -> tuple[str, bool]:
    """Return (url, blocked). Random hosts and long queries on an untrusted suffix are blocked."""
    rng = Random(seed)
    is_random_host = rng.random() < 0.2
    param_count = rng.randrange(6)
    host = (
        f"{rng.getrandbits(60):x}"
        if is_random_host
        else rng.choice(["news", "library"])
    )
    suffix = rng.choice(["aaa", "bbb"])
    query = "&".join(f"p={rng.randrange(99)}" for _ in range(param_count))
    url = f"https://{host}.{suffix}/{'part/' * rng.randrange(4)}{seed}?{query}"
    return url, is_random_host or (param_count > 3 and suffix == "bbb")


def test_longest_matching_rule_applies_and_untrained_model_defaults_to_allow(spark):
    rows = [*enumerate(CASES), (None, None), (None, None)]
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
    model = urls.train_url_model(
        create_df(spark, LABELLED_SCHEMA, [(None, True), ("x://a.b/", None)])
    )
    verdicts = {rule.name: rule.verdict for rule in URL_RULES} | {None: "allow"}
    assert bag(urls.classify_urls(pages, URL_RULES, model)) == bag(
        (page_id, *CASES[url], verdicts[CASES[url][2]], 0.5) for page_id, url in rows
    )
    assert (
        urls.classify_urls(
            create_df(spark, PAGES_SCHEMA, []), URL_RULES, model
        ).collect()
        == []
    )


def test_decision_stump_takes_one_newton_step_on_best_split(spark):
    df = spark.range(10).selectExpr("id AS x", "id % 2 AS y", "id >= 6 AS label")
    model = train_trees(
        df, ["y", "x"], "label", BoostingConfig(trees=1, depth=1, learning_rate=1)
    )
    assert model.trees == ("if(x <= 5.0D, -1.2D, 1.0D)",)
    assert df.select(model.probability()).first()[0] == pytest.approx(
        1 / (1 + math.exp(1.2))
    )


def test_model_classifies_unseen_urls_by_lexical_features(spark):
    labelled = create_df(
        spark,
        LABELLED_SCHEMA,
        [generate_labelled_url(seed % 900) for seed in range(1_000)],
    )
    model = urls.train_url_model(
        labelled, max_examples=600, boosting=BoostingConfig(trees=3)
    )
    unseen = [generate_labelled_url(seed) for seed in range(1_000, 1_300)]
    pages = create_df(
        spark, PAGES_SCHEMA, [(n, url) for n, (url, _) in enumerate(unseen)]
    )
    classified = urls.classify_urls(pages, [], model).collect()
    assert (
        sum((row.verdict == "block") == unseen[row.page_id][1] for row in classified)
        >= 294
    )


@pytest.mark.usefixtures("many_tasks")
def test_model_learns_per_suffix_labels_at_high_cardinality(spark):
    blocked_by_suffix = {f"s{n}": n % 2 == 0 for n in range(1_000, 2_000)}
    rows = [
        (f"x://{host}.{suffix}/", blocked)
        for suffix, blocked in blocked_by_suffix.items()
        for host in "abc"
    ]
    labelled = create_df(spark, LABELLED_SCHEMA, rows)
    model = urls.train_url_model(
        labelled, max_examples=100, boosting=BoostingConfig(trees=1, depth=1)
    )
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"x://d.{suffix}/") for n, suffix in enumerate(blocked_by_suffix)],
    )
    classified = sorted(urls.classify_urls(pages, [], model).collect())
    assert [row.verdict == "block" for row in classified] == list(
        blocked_by_suffix.values()
    )


def test_blocks_spam_pages_without_matching_rule(spark, data_root):
    classified = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    unmatched = classified.where("rule IS NULL").collect()
    is_spam = [any(word in row.host for word in urls.SPAM_WORDS) for row in unmatched]
    assert any(is_spam)
    assert [row.verdict == "block" for row in unmatched] == is_spam
    assert not {"Python", "Exchange"} & set(get_executed_plan(classified).split())
