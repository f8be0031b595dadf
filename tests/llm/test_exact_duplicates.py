import hashlib
from collections import defaultdict

import pytest

from bookmart.llm import exact_duplicates, queries
from bookmart.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from bookmart.llm.exact_duplicates import ChunkingConfig
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import bag, get_executed_plan
from tests.llm.corpus import (
    make_text_block,
    create_documents_df,
    lowered,
    edge_case_rows,
    generate_text,
)

LONG_TEXT = generate_text(30, 5_000)
TEXTS = [
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + " ",
    LONG_TEXT[:9_000] + "x" + LONG_TEXT[9_001:],
    "É",
    "é",
]
ROWS = [
    *edge_case_rows(),
    *[(n, text, "aa", "b") for n, text in enumerate(TEXTS + ["hot"] * 40, 100)],
]


def expected_duplicate_groups() -> dict[str, list[tuple]]:
    """Group rows by lowercased text. The last row in each group is the one to keep."""
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        groups[lowered(row[1])].append(row)
    return groups


def test_insertion_changes_only_nearby_chunks():
    config = ChunkingConfig(min_bytes=64, spacing=256, max_bytes=1_024)
    texts = [LONG_TEXT, "A new start. " + LONG_TEXT, "x" * 3_000, ""]
    chunked = config.cut(make_text_block(texts))
    assert [b"".join(chunks).decode() for chunks in chunked] == texts
    assert all(64 <= len(chunk) <= 1_024 for chunks in chunked for chunk in chunks[:-1])
    assert len(set(chunked[1]) - set(chunked[0])) <= 2 < 50 < len(chunked[0])


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("digest_bits", [63, 1])
def test_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    docs = create_documents_df(spark, ROWS)
    config = ChunkingConfig(digest_bits=digest_bits)
    assert bag(exact_duplicates.find_duplicate_groups(docs, config)) == bag(
        (
            row[0],
            rows[-1][0],
            len(rows),
            n == len(rows),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in expected_duplicate_groups().items()
        for n, row in enumerate(rows, 1)
    )


@pytest.mark.usefixtures("many_tasks")
def test_keeps_one_full_row_per_group_with_one_shuffle_per_side(spark):
    deduplicated = exact_duplicates.drop_exact_duplicates(
        create_documents_df(spark, ROWS)
    )
    assert bag(deduplicated) == bag(
        create_documents_df(
            spark, [rows[-1] for rows in expected_duplicate_groups().values()]
        )
    )
    assert get_executed_plan(deduplicated).count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_groups(spark):
    assert (
        exact_duplicates.find_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.exact_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(data_dir, EXACT_DUPLICATE_GROUPS_SQL))
