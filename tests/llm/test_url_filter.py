import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm import url_filter
from matchloom.llm.url_filter import RuleTrie, classify_urls
from tests.comparing import assert_rows_equal
from tests.llm.corpus import create_df

SCHEMA = "page_id bigint, url string"

# All URLs are synthetic test data.
CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    (
        "http://example.net/en/ads.html#top",
        "example.net",
        "/en/ads.html",
        "example.net/en/ads",
        "block",
    ),
    ("http://example.net?to=http://b.net/", "example.net", "", None, "allow"),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, "allow"),
    ("ftp://É.test", "É.test", "", "test", "block"),
    ("://net/" + "a/" * 100_000, "net", "/" + "a/" * 100_000, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_example_urls(spark):
    id_cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = create_df(
        spark, [(page_id, case[0]) for page_id, case in id_cases], SCHEMA
    )
    result_df = classify_urls(
        pages_df,
        allow=["example.net/en/", "test"],
        block=["net/", "example.net/en/ads", "test"],
    )
    assert_rows_equal(
        result_df, [(page_id, *case[1:], case[0]) for page_id, case in id_cases]
    )


def test_empty_table_and_empty_rules(spark):
    assert classify_urls(create_df(spark, [], SCHEMA), block=["net/"]).collect() == []
    assert (
        classify_urls(create_df(spark, [(1, "http://a.net/")], SCHEMA), default="block")
        .first()
        .verdict
        == "block"
    )


def test_rejects_malformed_rules_and_rule_sets_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_TRIE_SIZE", 10)
    for rules in (["http://a.net/"], ["/en/"], [f"site{i}.net" for i in range(10)]):
        with pytest.raises(ValueError):
            classify_urls(create_df(spark, [], SCHEMA), block=rules)


host_strategy = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("ab/", max_size=4).map("/".__add__)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(host_strategy, paths, st.sampled_from(["allow", "block"])),
        max_size=25,
    ),
    host_strategy,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    trie, matching_rules = RuleTrie(), []
    for rule_host, rule_path, verdict in rules:
        trie.add(rule_host + rule_path, verdict)
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
            matching_rules.append(
                (
                    len(rule_host + rule_path),
                    len(rule_host),
                    rule_host + rule_path,
                    verdict,
                )
            )
    assert (
        trie.longest_match(host, path) == max(matching_rules, default=(None, None))[-2:]
    )
