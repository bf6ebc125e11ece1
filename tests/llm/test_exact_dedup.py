import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from formbook.llm import queries, queries_sql
from formbook.llm.exact_dedup import find_exact_duplicates, plan_merge_fan_ins
from tests.compare import assert_matches_sql
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    make_text_df,
    with_colliding_columns,
)


def brute_force(rows: list[tuple]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("fan_in", "digest_bits"), [(16, 64), (2, 64), (3, 2)])
def test_edge_cases_match_brute_force_across_fan_ins_and_hash_collisions(
    spark, fan_in, digest_bits
):
    docs_df = with_colliding_columns(make_docs_df(spark, make_edge_case_rows()))
    result_df = find_exact_duplicates(docs_df, fan_in=fan_in, digest_bits=digest_bits)
    assert Counter(map(tuple, result_df.collect())) == brute_force(
        make_edge_case_rows()
    )


def test_skewed_text_is_salted(spark):
    texts = [f"text {i}" if i % 3 else "the  same" for i in range(3000)]
    result_df = find_exact_duplicates(make_text_df(spark, texts), fan_in=2)
    assert "_salt" in physical_plan(result_df)
    assert Counter(map(tuple, result_df.collect())) == brute_force(
        list(enumerate(texts))
    )


@pytest.mark.parametrize("partitions", [1, 2, 16, 17, 211, 20_000])
def test_merge_fan_ins_cover_all_partitions_with_bounded_overhead(partitions):
    fan_ins = plan_merge_fan_ins(partitions, 16)
    assert partitions <= math.prod(fan_ins) < 1.5 * partitions and max(fan_ins) <= 16


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_text_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), queries_sql.EXACT_DUPLICATES_SQL, data_dir
    )
