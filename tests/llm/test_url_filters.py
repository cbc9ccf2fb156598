"""Test URL filters against brute-force matching of every rule on every URL."""

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from playerpulse.llm import queries, url_filters
from playerpulse.llm.url_filters import (
    apply_url_rules,
    compile_pattern_rules,
    select_rarest_tokens,
    create_rule_table,
    compile_site_rules,
)
from tests.llm.corpus import collect_sorted_by_key, add_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id BIGINT, url STRING"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
EXPECTED = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://EXAMPLE.com/en/x?y=/z#top": (
        "example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://example.com\n/en/": ("example.com\n", "/en/", None, "allow"),
    "x://É.net/fr/a://b.com/": ("É.net", "/fr/a://b.com/", "net/fr/", "block"),
    "http://a.org?next=http://b.net/es/": ("a.org", "", None, "allow"),
    "http://big-casino.example.org/": ("big-casino.example.org", "/", None, "block"),
    "http://big-casino.example.com/": ("big-casino.example.com", "/", "com/", "allow"),
    "http://roads.example.org/casino": ("roads.example.org", "/casino", None, "allow"),
    "http://example.org/Setup.EXE": ("example.org", "/Setup.EXE", None, "block"),
    "http://a.net/es/"
    + "x/" * 100_000: ("a.net", "/es/" + "x/" * 100_000, "net/es/", "block"),
}


@pytest.fixture(scope="module")
def rules(spark):
    return compile_site_rules(create_rule_table(spark, queries.SITE_RULES)).unionByName(
        url_filters.compile_blocklist_rules(spark)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, rules):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [*enumerate(EXPECTED), (None, "x://b.net/es/"), (None, "x://b.net/es/")],
    )
    rows = collect_sorted_by_key(
        apply_url_rules(
            add_conflicting_columns(pages_df, "host", "token", "verdict"), rules
        ),
        "page_id",
    )
    expected = [*EXPECTED.values(), *[("b.net", "/es/", "net/es/", "block")] * 2]
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == expected


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)

    def generate_url_part(*extra_fragments: str) -> str:
        return "".join(
            rng.choices(
                ["a", "b", "ab", ".", "-", *extra_fragments], k=rng.randint(1, 4)
            )
        )

    def matches_pattern(pattern: str, text: str) -> bool:
        regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\^", r"(?!(?<=\w)\w)")
        return re.fullmatch(regex, text) is not None

    verdicts = ["allow", "block"]
    site_rules = [
        (rng.choice(verdicts), generate_url_part(), "/" + generate_url_part("/"))
        for _ in range(300)
    ]
    pattern_rules = [
        (
            rng.choice(verdicts),
            generate_url_part("*", "*^"),
            "/" + generate_url_part("*", "^*"),
        )
        for _ in range(300)
    ]
    urls = [(generate_url_part(), "/" + generate_url_part("/")) for _ in range(400)]

    expected = []
    for host, path in urls:
        matches = [
            (True, h + p, v)
            for v, h, p in site_rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        matches += [
            (False, f"{h} {p}", v)
            for v, h, p in pattern_rules
            if matches_pattern(h, host) and matches_pattern(p, path)
        ]
        best_match = max(
            matches,
            key=lambda rule: (rule[0], len(rule[1]), rule[2], rule[1]),
            default=(False, None, "block"),
        )
        expected.append(best_match[1:])

    pages_df = make_df(
        spark, PAGES_SCHEMA, enumerate(f"x://{host}{path}" for host, path in urls)
    )
    rules_df = compile_site_rules(create_rule_table(spark, site_rules)).unionByName(
        compile_pattern_rules(create_rule_table(spark, pattern_rules))
    )
    rows = collect_sorted_by_key(
        apply_url_rules(pages_df, rules_df, default="block"), "page_id"
    )
    assert [(row["rule"] or row["pattern"], row["verdict"]) for row in rows] == expected
    assert len({name for name, _ in expected}) > 40


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules_df = compile_pattern_rules(
        create_rule_table(
            spark, [("block", "*.rare.com", "/unseen*"), ("block", "*part*", None)]
        )
    )
    url_tokens_df = make_df(spark, "token STRING", zip(["com", "com", "rare"]))
    assert collect_sorted_tuples(
        select_rarest_tokens(rules_df, url_tokens_df), "token"
    ) == [("",), ("rare",)]


def test_handles_empty_pages_and_null_rules_and_rejects_invalid_verdict(spark, rules):
    assert apply_url_rules(make_df(spark, PAGES_SCHEMA, []), rules).isEmpty()
    page_df = make_df(spark, PAGES_SCHEMA, [(1, "x://a.com/")])
    assert collect_sorted_tuples(
        apply_url_rules(
            page_df,
            compile_site_rules(create_rule_table(spark, [("block", None, None)])),
        ),
        "verdict",
    ) == [("allow",)]
    with pytest.raises(SparkRuntimeException, match="verdict must be"):
        compile_site_rules(create_rule_table(spark, [("deny", "com", "/")])).collect()
