import itertools
import re
from collections import Counter

import pytest

from formbook.llm import queries, queries_sql
from formbook.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from tests.compare import assert_matches_sql
from tests.helpers import configured
from tests.llm.corpus import make_docs_df, lower_ascii, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string"
# Synthetic URLs and rules for testing.
HOSTS = (
    "example.net",
    "A.Example.NET",
    "badexample.net",
    "net",
    "x.org",
    "org.x",
    "x.net:80",
)
HOSTS += ("ads7.example.com", "example.com", "examplexcom", "É.org", "")
PATHS = ("", "/", "/en", "/en/1", "/EN/", "/de/x.gif", "/fr/\n/a+b(")
PATHS += ("?q=/en/", "#/fr/", "/english")
PATTERN_RULES = (
    *queries.URL_RULES,
    ("ads*.example.com", None, "block"),
    ("*", "/*.gif", "block"),
    (None, "/fr/*/a+b(", "block"),
    ("X.ORG", "/eng", "allow"),
    ("x.org", "/eng", "block"),
    ("x.org", "/eng", "block"),
    ("*amplex*", "*n*/*", "block"),
)


def brute_force(page_id, url, rules) -> tuple:
    def matches_wildcard(pattern: str, text: str) -> bool:
        return bool(
            re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text, re.S)
        )

    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + rest
    matching_rules = [
        (len((domain + prefix).replace("*", "")), verdict, domain + prefix)
        for domain, prefix, verdict in (
            (lower_ascii(h or ""), p or "", v) for h, p, v in rules
        )
        if matches_wildcard(f"*.{domain or '*'}", f".{host}")
        and matches_wildcard(f"{prefix}*", path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("rules", [PATTERN_RULES, ()])
def test_edge_case_urls_match_brute_force(spark, rules):
    urls = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.net/en/",
        "a://b://example.net/",
        f"x://examplexcom{'/n' * 50_000}",
    ]
    pages = [*enumerate(urls), (None, urls[3]), *[(3, urls[3])] * 1500]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = apply_url_rules(
            with_colliding_columns(make_docs_df(spark, pages, PAGE_SCHEMA)),
            make_docs_df(spark, rules, RULE_SCHEMA),
        )
        actual = Counter(map(tuple, verdicts_df.collect()))
    assert actual == Counter(brute_force(*page, rules) for page in pages)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens = ["", "example", "net", "/en"] * 3 + [
        "",
        "example",
        "com",
        "/de",
        "/de",
        "net",
    ]
    rules = [
        *queries.URL_RULES[1:3],
        ("ad*.net", "/rare", "block"),
        ("*x*", "", "block"),
    ]
    index_df = index_rules(
        make_docs_df(spark, rules, RULE_SCHEMA),
        make_docs_df(spark, zip(url_tokens), "token string"),
    )
    assert {row.decision.rule: row.token for row in index_df.collect()} == {
        "example.net/en/": "/en",
        "example.com/de/": "com",
        "ad*.net/rare": "net",
        "*x*": "",
    }


def test_empty_input_returns_no_rows_and_invalid_verdict_raises(spark):
    pages_df = make_docs_df(spark, [], PAGE_SCHEMA)
    assert apply_url_rules(
        pages_df, make_docs_df(spark, queries.URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            pages_df, make_docs_df(spark, [("net", "/", None)], RULE_SCHEMA)
        )


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, queries_sql.URL_VERDICTS_SQL, data_dir)
