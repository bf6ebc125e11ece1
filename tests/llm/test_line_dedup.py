from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from formbook.llm import frames, queries, queries_sql
from formbook.llm.bloom import build_duplicate_filter
from formbook.llm.line_dedup import drop_repeated_lines
from tests.compare import assert_matches_sql
from tests.helpers import configured
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_docs_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_text_df,
    with_colliding_columns,
)

BOILERPLATE_LINE = "All rights are reserved here"


def make_rows_with_duplicate_lines() -> list[tuple]:
    extra_rows = [
        (200, f"{BOILERPLATE_LINE}\nown line\n{BOILERPLATE_LINE}"),
        (201, f" \t{BOILERPLATE_LINE.upper()}\r\n"),
        (202, BOILERPLATE_LINE),
        (203, f"\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\x0b"),
        (202, BOILERPLATE_LINE),
        (201, "\n".join([BOILERPLATE_LINE, "x"] * 20_000)),
        (None, f"{BOILERPLATE_LINE}\nin two documents and one without id"),
        *[
            (doc_id, "in two documents and one without id")
            for doc_id in (204, 205, 205)
        ],
        *[
            (doc_id, f"{'é' * 19}\n{'é' * 20}\n{'🙂' * 19}")
            for doc_id in (206, 207, 208)
        ],
        (209, f"{'É' * 20}\n\u00a0{BOILERPLATE_LINE}"),
    ]
    return [*make_edge_case_rows(), *((*row, None, None) for row in extra_rows)]


def brute_force(rows: list[tuple], choose) -> Counter:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_ids = {
        k: choose(ids)
        for k, ids in ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    expected = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def outcome(rows: list) -> Counter:
    return Counter((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)


@pytest.mark.parametrize(
    ("keep", "choose", "filter_bytes"), [("first", min, 1 << 20), ("last", max, 1)]
)
def test_edge_cases_match_brute_force_even_with_saturated_bloom_filter(
    spark, keep, choose, filter_bytes
):
    rows = make_rows_with_duplicate_lines()
    docs_df = with_colliding_columns(make_docs_df(spark, rows))
    results = drop_repeated_lines(
        docs_df, keep=keep, max_filter_bytes=filter_bytes
    ).collect()
    assert outcome(results) == brute_force(rows, choose)
    assert_colliding_columns_preserved(results, replaced=["N_Lines"])


@pytest.mark.parametrize("digest_bits", [1, 9])
def test_hash_collisions_are_resolved_by_comparing_line_text(spark, digest_bits):
    rows = [
        (i, f"{generate_text(i % 150, 9)}\n{generate_text(1000 + i % 170, 9)}")
        for i in range(400)
    ]
    docs_df = make_docs_df(spark, rows, "doc_id long, text string")
    results = drop_repeated_lines(docs_df, digest_bits=digest_bits).collect()
    assert outcome(results) == brute_force(rows, min)
    assert {row.n_dropped for row in results} == {0, 1, 2}


def test_skewed_line_is_deduplicated_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MAX_SIEVE_WORDS", 4)
    rows = [
        (i, f"{generate_text(i, 9)}\n{BOILERPLATE_LINE if i % 4 else ''}")
        for i in range(2000)
    ]
    rows += [rows[5]] * 1000
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = drop_repeated_lines(
            make_docs_df(spark, rows, "doc_id long, text string")
        ).collect()
    assert outcome(results) == brute_force(rows, min)


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_hash_df(count: int):
        return spark.range(count).select(F.xxhash64("id"))

    hashes_df = make_hash_df(200_000).union(make_hash_df(5_000))
    bloom_filter = build_duplicate_filter(
        hashes_df, lambda batch: batch[0].to_numpy().view("uint64"), 1 << 20
    )
    is_candidate = bloom_filter.might_hold(
        make_hash_df(200_000).toArrow()[0].to_numpy().view(np.uint64)
    )
    assert is_candidate[:5_000].all() and is_candidate[5_000:].mean() < 0.03
    assert bloom_filter.shared.value[0].nbytes <= 4 * 5_000


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_text_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.line_dedup(spark, data_dir), queries_sql.CLEANED_LINES_SQL, data_dir
    )
