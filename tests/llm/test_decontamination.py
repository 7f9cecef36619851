"""Tests for decontamination against a brute-force sliding-window search."""

import random

import pytest

from rowcast.frames import create_local_dataframe
from rowcast.llm import decontamination
from rowcast.llm.decontamination import Contamination, Winnowing
from rowcast.operators import lookups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
    words_of,
)
from tests.support.tables import collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items):
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        width = min(10, len(item))
        windows = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("gram_words", "filter_bits"), [(6, 2**27), (2, 64), (10, 2**27)]
)
def test_matches_brute_force_on_repetitive_text(
    spark, monkeypatch, gram_words, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)

    def generate_text(n):
        return "".join(
            rng.choices(["a ", "A_", "b-", "é ", "É\n"], [4, 4, 6, 1, 1], k=n)
        )

    items = [generate_text(n) for n in [0, 7, 8, 9, 10, 11, 40, 60]] + [
        "é É é",
        "a " * 30,
    ]
    texts = [generate_text(rng.randrange(120)) for _ in range(300)] + items
    contamination = Contamination(
        create_documents_df(spark, texts),
        create_documents_df(spark, items, ITEM_SCHEMA),
        Winnowing(gram_words=gram_words),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert 50 < sum(n_matched > 0 for _, _, n_matched, _ in expected) < 290
    assert collect_sorted_tuples(contamination.report()) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_reports_each_edge_case_row_and_keeps_clean_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    generator = TextGenerator()
    item = generator.text(12)
    long_text = generator.text(300_000)
    items = [
        (1, item),
        (1, item),
        (None, "nameless1"),
        (2, None),
        (3, "?!"),
        (4, "Single1"),
    ]
    clean_rows = [(None, None), (1, ""), (2, "fine"), (2, "fine")]
    rows = [
        *clean_rows,
        (None, item),
        (2, f"{long_text} {item}"),
        (3, "nameless1"),
        (4, "a single1 b"),
    ]
    documents_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    contamination = Contamination(
        documents_df,
        add_conflicting_columns(create_local_dataframe(spark, items, ITEM_SCHEMA)),
    )
    assert collect_sorted_tuples(contamination.report()) == [
        *[
            (None, 0, 0, []),
            (None, 12, 12, [1]),
            (1, 0, 0, []),
            (2, 1, 0, []),
            (2, 1, 0, []),
        ],
        *[(2, 300_012, 12, [1]), (3, 1, 1, []), (4, 3, 1, [4])],
    ]
    assert collect_sorted_tuples(contamination.spans().filter("doc_id = 4")) == [
        (4, 4, 1, 2)
    ]
    assert collect_sorted_tuples(contamination.clean()) == collect_sorted_tuples(
        add_conflicting_columns(
            create_local_dataframe(spark, clean_rows, DOCUMENT_SCHEMA)
        )
    )


def test_empty_tables_produce_no_matches(spark):
    documents_df = create_documents_df(spark, ["a b"])
    items_df = create_documents_df(spark, ["a b"], ITEM_SCHEMA)
    assert collect_sorted_tuples(
        Contamination(documents_df, items_df.limit(0)).report()
    ) == [(0, 2, 0, [])]
    assert Contamination(documents_df.limit(0), items_df).report().isEmpty()
