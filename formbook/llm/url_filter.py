"""Allow or block URLs using pattern rules indexed by their rarest token.

A token is a run of ASCII letters and digits. Each rule is indexed by its complete literal token
that occurs in the fewest URLs. An equi-join on the URL's tokens finds the candidate rules, and only
their regular expressions are evaluated. Rules are stored in a DataFrame, so they scale to millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import quoted
from formbook.llm.columns import ascii_lower, null_to_empty
from formbook.llm.frames import ROW_NO, attach, row_no, split_by_bloom_filter
from formbook.sources.scratch import materialize, staged

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"\p{Alnum}+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![\p{Alnum}*])\p{Alnum}++(?!\*)"
# Sentinel token added to every URL. Rules with no complete token are indexed under it.
_MATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    default: str = ALLOW,
) -> DataFrame:
    """Return the id, ``host``, ``path``, winning ``rule`` and ``verdict`` for each page row.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the ``url`` path. ``*`` matches any text within the host or the path, and a null or
    empty part matches everything. The rule with the most literal characters wins; ties go to block
    rules, then to the last rule in code point order. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A verdict other than allow or block raises ``ValueError``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows and rows with
    null ids are preserved, duplicate rules are deduplicated, and either input may be empty.
    """
    is_valid = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    if default not in (ALLOW, BLOCK) or not rules.filter(~is_valid).isEmpty():
        raise ValueError(f"Every verdict must be '{ALLOW}' or '{BLOCK}'")
    url = F.col("url")
    page_id = F.col(quoted(id_column)).alias("page")
    urls = materialize(
        pages.select(
            page_id, url_host(url).alias("host"), url_path(url).alias("path"), row_no()
        )
    )
    url_tokens = urls.select(
        ROW_NO,
        F.concat("host", "path").alias("subject"),
        F.explode(_extract_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN)).alias(
            "token"
        ),
    )
    rule_index = index_rules(rules, url_tokens)
    candidate_tokens, _ = split_by_bloom_filter(url_tokens, rule_index, "token")
    decisions = (
        attach(candidate_tokens, rule_index, "token", "inner")
        .filter(F.regexp_like("subject", "expression"))
        .groupBy(ROW_NO)
        .agg(F.max("decision").alias("decision"))
    )
    return urls.join(decisions, ROW_NO, "left").select(
        F.col("page").alias(id_column),
        "host",
        "path",
        "decision.rule",
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule's rarest ``token``, regular ``expression`` and ``decision``."""
    host = ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    rule_text = F.concat(host, path)
    decision = F.struct(
        F.length(F.replace(rule_text, F.lit("*"))).alias("literals"),
        "verdict",
        rule_text.alias("rule"),
    )
    rule_tokens = rules.select(
        _build_rule_regex(host, path).alias("expression"),
        decision.alias("decision"),
        F.explode(
            _extract_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )
    with staged(rule_tokens) as rule_tokens:
        candidate_tokens, _ = split_by_bloom_filter(url_tokens, rule_tokens, "token")
        frequencies = candidate_tokens.groupBy("token").agg(F.count("*").alias("urls"))
        sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
        return materialize(
            attach(rule_tokens, frequencies, "token", spread_by="expression")
            .groupBy("expression", "decision")
            .agg(F.min_by("token", sort_key).alias("token"))
        )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host tokens, slash-prefixed path tokens and the match-all token."""
    host_tokens = F.regexp_extract_all(host, F.lit(pattern), 0)
    path_tokens = F.regexp_extract_all(path, F.lit(pattern), 0)
    prefixed = F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    return F.array_distinct(
        F.concat(host_tokens, prefixed, F.array(F.lit(_MATCH_ALL_TOKEN)))
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regular expression to match against a URL's concatenated host and path.

    Atomic groups match the text after each path wildcard only at its first occurrence, which
    prevents catastrophic backtracking on long URLs when a rule has several wildcards.
    """

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))

    return F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        glob_to_regex(F.when(host == "", "*").otherwise(host), "[^/]*"),
        F.lit("(?![^/])(?>"),
        glob_to_regex(path, ")(?>.*?"),
        F.lit(")"),
    )
