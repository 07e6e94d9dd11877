"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, when

from loanlens.llm import jobs, statements
from loanlens.llm.url_filter import (
    apply_explicit_rules,
    assign_url_verdicts,
    evaluate_rules,
    mine_block_rules,
)
from loanlens.sources.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import run_statement, words

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def expand_rules(rules_df) -> list[tuple]:
    """Expand each rule to one (tokens, support, confidence) per combination of equivalent tokens."""
    return [
        (tuple(sorted(tokens)), row.support, row.confidence)
        for row in rules_df.collect()
        for tokens in product(*row.alike)
    ]


def index_by_path_words(rules: list[tuple]) -> dict:
    return {frozenset(x[5:] for x in rule[0]): rule[1:] for rule in rules}


@pytest.fixture
def listed(spark):
    def apply_rules(urls):
        pages_df = create_local_df(spark, urls, "page_id long, url string")
        pages_df = pages_df.selectExpr(
            "*", "1 AS host", "2 AS rule", "3 AS token", "4 AS verdict"
        )
        rules = [
            *jobs.EXPLICIT_URL_RULES,
            ("net", "/es/", "allow"),
            (None, "/", "block"),
        ]
        schema = "host string, path string, verdict string"
        return apply_explicit_rules(pages_df, create_local_df(spark, rules, schema))

    return apply_rules


def test_explicit_verdicts_match_sql_without_python_udfs(spark, corpus):
    verdicts_df = jobs.url_verdicts(spark, corpus)
    explicit_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    expected = run_statement(corpus, statements.LISTED_URL_VERDICTS)
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", explicit_verdict),
        expected,
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))


def test_handles_edge_case_urls(listed):
    cases = {
        None: ("", "", None, None),
        "": ("", "", None, None),
        "example.com/en/": ("", "", None, None),
        "HTTP://WWW.Example.COM/en/x?a=/b#c": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?u=y://b.net/es/": ("example.com", "", None, None),
        "x://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "x://a.net:80/es/": ("a.net:80", "/es/", None, None),
        "x://" + "a." * 50_000 + "com/": ("a." * 50_000 + "com", "/", "com/", "allow"),
    }
    rows = listed(
        [*enumerate(cases), (4, "x://a.example.com/en/"), (None, "")]
    ).collect()
    assert len(rows) == len(cases) + 1
    assert {row.url: tuple(row[2:]) for row in rows} == cases


def test_mined_rules_match_brute_force(spark, as_if_large):
    rng, labelled = random.Random(2), []
    for i in range(300):
        tokens = rng.sample("abcdefg", 3)
        blocked = "a" in tokens or {"b", "c"} <= set(tokens) or rng.random() < 0.05
        labelled.append((frozenset(tokens), f"x://{i}/{'/'.join(tokens)}", blocked))
    n_blocked = sum(blocked for *_, blocked in labelled)
    candidates = {}
    for rule in (frozenset(x) for n in (1, 2, 3) for x in combinations("abcdefg", n)):
        matched_labels = [blocked for tokens, _, blocked in labelled if rule <= tokens]
        if (
            sum(matched_labels) >= 3
            and sum(matched_labels) / len(matched_labels) >= 0.9
        ):
            candidates[rule] = (
                sum(matched_labels) / n_blocked,
                sum(matched_labels) / len(matched_labels),
            )
    expected = {
        rule: x
        for rule, x in candidates.items()
        if not any(other < rule for other in candidates)
    }
    urls_df = create_local_df(
        spark, [row[1:] for row in labelled], LABELLED_URLS_SCHEMA
    )
    actual = index_by_path_words(
        expand_rules(mine_block_rules(urls_df, significance=None))
    )
    assert actual == expected and {frozenset("a"), frozenset("bc")} <= set(actual)


@pytest.mark.parametrize("n_shared", [8, 40])
def test_finds_predictive_pair_despite_tokens_with_higher_block_rates(
    spark, listed, n_shared
):
    shared_tokens = [f"{first}{second}" for first in "abcde" for second in "abcdefgh"][
        :n_shared
    ]
    query = "&".join(shared_tokens)
    labelled = [
        *((f"x://free.{i}/prize?{query}", True) for i in range(100)),
        *((f"x://{i}/?{query}", False) for i in range(100)),
        *((f"x://free.{i}/", False) for i in range(150)),
        *((f"x://{i}/prize", False) for i in range(150)),
    ]
    rules_df = mine_block_rules(create_local_df(spark, labelled, LABELLED_URLS_SCHEMA))
    pair = ("host:free", "path:prize")
    expected = [
        pair,
        *((token, f"query:{word}") for token in pair for word in shared_tokens),
    ]
    assert sorted(rule[0] for rule in expand_rules(rules_df)) == sorted(expected)
    assert rules_df.count() == 3
    urls = [
        "x://free.org/prize",
        f"x://free.org/?{shared_tokens[-1]}",
        f"x://a.org/?{query}",
    ]
    verdicts = sorted(
        assign_url_verdicts(listed(list(enumerate(urls))), rules_df).collect()
    )
    assert [row.verdict for row in verdicts] == ["block", "block", "allow"]
    assert verdicts[1].mined_rule == f"host:free query:{shared_tokens[-1]}"


@pytest.mark.parametrize("max_tokens", [1, 8])
def test_mined_rules_match_brute_force_for_mixed_length_urls(
    spark, as_if_large, max_tokens
):
    rng, labelled = random.Random(4), []
    for i in range(160):
        tokens = set(rng.sample("abcdefghijk", rng.choice((3, 6, 9, 10))))
        tokens |= {"z"} if "a" in tokens else set()
        blocked = set("abc") <= tokens or rng.random() < 0.3
        labelled.append((tokens, f"x://{i}/{'/'.join(sorted(tokens))}", blocked))
    n_blocked = sum(blocked for *_, blocked in labelled)
    candidates = {}
    for rule in (
        frozenset(x) for n in range(1, 13) for x in combinations("abcdefghijkz", n)
    ):
        matched_labels = [blocked for tokens, _, blocked in labelled if rule <= tokens]
        if (
            sum(matched_labels) >= 3
            and sum(matched_labels) / len(matched_labels) >= 0.9
        ):
            candidates[rule] = (
                sum(matched_labels) / n_blocked,
                sum(matched_labels) / len(matched_labels),
            )
    expected = {
        rule: x
        for rule, x in candidates.items()
        if not any(other < rule for other in candidates)
    }
    urls_df = create_local_df(
        spark, [row[1:] for row in labelled], LABELLED_URLS_SCHEMA
    )
    mined_rules = expand_rules(
        mine_block_rules(urls_df, max_tokens=max_tokens, significance=None)
    )
    actual = index_by_path_words(mined_rules)
    assert actual == expected and len(mined_rules) == len(expected)
    assert max(map(len, actual)) > 3


def test_mined_rules_classify_unseen_urls_unless_explicit_rule_matches(spark, listed):
    long_path = "/".join(words(60, 1))
    labelled = [
        *((f"x://free-{name}.org/prize", True) for name in words(5, 2)),
        *((f"x://free-{name}.org/news", False) for name in words(5, 3)),
        *((f"x://{name}.org/prize", False) for name in words(5, 4)),
        *((f"x://{i}.io/{long_path}", True) for i in range(5)),
        (None, True),
        ("x://a.org", None),
    ]
    rules_df = mine_block_rules(
        create_local_df(spark, labelled, LABELLED_URLS_SCHEMA), significance=None
    )
    urls = ["x://new.free.org/a/prize", "x://free.com/prize", "x://free.org/", None]
    verdicts = sorted(
        assign_url_verdicts(listed(list(enumerate(urls))), rules_df).collect()
    )
    assert [row.verdict for row in verdicts] == ["block", "allow", "allow", "allow"]
    assert (verdicts[0].mined_rule, verdicts[0].confidence) == (
        "host:free path:prize",
        1,
    )


@pytest.mark.parametrize("max_tokens", [3, 8])
def test_significant_rules_match_brute_force(spark, max_tokens):
    rng = random.Random(5)
    letters = "abcdefghij"
    labelled = []
    for i in range(900):
        tokens = set(rng.sample(letters, rng.choice((2, 3, 4, 6))))
        blocked = set("abc") <= tokens or set("de") <= tokens or rng.random() < 0.1
        labelled.append((tokens, f"x://{i}/{'/'.join(sorted(tokens))}", blocked))
    n_blocked = sum(blocked for *_, blocked in labelled)
    confident_rules = set()
    significant_rules = {}
    base_rate = n_blocked / len(labelled)
    for rule in (frozenset(x) for n in range(1, 7) for x in combinations(letters, n)):
        matched_labels = [blocked for tokens, _, blocked in labelled if rule <= tokens]
        if (
            sum(matched_labels) >= 3
            and (confidence := sum(matched_labels) / len(matched_labels)) >= 0.9
        ):
            confident_rules.add(rule)
            likelihood_ratio = math.prod(
                base_rate / confidence if x else (1 - base_rate) / (1 - confidence)
                for x in matched_labels
            )
            if likelihood_ratio * (2 * len(letters)) ** len(rule) <= 0.05:
                significant_rules[rule] = (sum(matched_labels) / n_blocked, confidence)
    expected = {
        rule: x
        for rule, x in significant_rules.items()
        if not any(other < rule for other in significant_rules)
    }
    urls_df = create_local_df(
        spark, [row[1:] for row in labelled], LABELLED_URLS_SCHEMA
    )
    assert (
        index_by_path_words(
            expand_rules(mine_block_rules(urls_df, max_tokens=max_tokens))
        )
        == expected
    )
    assert set(expected) == {
        frozenset("abc"),
        frozenset("de"),
    } and confident_rules > set(significant_rules)


@pytest.mark.parametrize("n_deciding", [0, 3])
def test_recovers_injected_rule_from_long_urls_without_false_positives(
    spark, n_deciding
):
    rng = random.Random(6)
    vocabulary = words(40, 6)
    labelled = []
    injected_rules = [frozenset(vocabulary[:n_deciding])] * bool(n_deciding)
    for i in range(1000):
        tokens = rng.sample(vocabulary, 20)
        blocked = rng.random() < 0.3 or any(
            rule <= set(tokens) for rule in injected_rules
        )
        labelled.append((f"x://{i}/{'/'.join(tokens)}", blocked))
    rules_df = mine_block_rules(create_local_df(spark, labelled, LABELLED_URLS_SCHEMA))
    assert list(index_by_path_words(expand_rules(rules_df))) == injected_rules


def test_mines_pair_from_page_labels_when_neither_token_suffices(spark, tmp_path):
    host_path_pairs = list(
        product(("free", "daily", "city"), ("prize", "news", "sport"))
    )
    pages = [
        (i, "x://{}.org/{}/".format(*host_path_pairs[i % 9]) + str(i))
        for i in range(450)
    ]
    labels = [(i, i % 9 == 0, "clashing") for i in range(360)]
    for name, rows, schema in (
        ("pages", pages, "page_id long, url string"),
        ("page_labels", labels, "page_id long, blocked boolean, url string"),
    ):
        create_local_df(spark, rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    blocked_rows = (
        jobs.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'").collect()
    )
    assert sorted(row.page_id for row in blocked_rows) == list(range(0, 450, 9))
    assert {(row.rule, row.mined_rule) for row in blocked_rows} == {
        (None, "host:free path:prize")
    }
    metrics = jobs.url_rule_accuracy(spark, str(tmp_path)).first()
    assert (metrics.precision, metrics.recall) == (1, 1) and 0 < metrics.n < 180


@pytest.mark.parametrize("blocked", [True, False])
def test_mines_no_rules_when_all_labels_are_identical(spark, blocked):
    labelled = [(f"x://a.org/b/{i}", blocked) for i in range(20)]
    assert mine_block_rules(
        create_local_df(spark, labelled, LABELLED_URLS_SCHEMA)
    ).isEmpty()


def test_handles_empty_input(spark, listed):
    rules_df = mine_block_rules(create_local_df(spark, [], LABELLED_URLS_SCHEMA))
    assert assign_url_verdicts(listed([]), rules_df).isEmpty()
    assert (
        assign_url_verdicts(listed([(1, "x://a.org/")]), rules_df).first().verdict
        == "allow"
    )
    assert evaluate_rules(
        create_local_df(spark, [], LABELLED_URLS_SCHEMA), rules_df
    ).first() == (0, 0, 0, None, None)
