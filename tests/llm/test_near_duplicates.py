"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

from itertools import combinations

from pyspark.sql.functions import array, lit

from rowcast.frames import create_local_dataframe
from rowcast.llm import near_duplicates
from rowcast.llm.near_duplicates import NearDuplicates, SimilarityConfig
from rowcast.operators import lookups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    lcs_length,
    create_documents_df,
    find_connected_components,
    add_conflicting_columns,
    words_of,
)
from tests.support.tables import collect_sorted_tuples


class SingleBucketSketch(SimilarityConfig):
    """Worst-case sketch that puts all texts in one bucket, making every pair a candidate."""

    def sketches(self, text):
        return array(lit(0).cast("bigint"))


def brute_force_class_ids(texts):
    shingles = [
        list(zip(*[words_of(text)[offset:] for offset in range(5)])) for text in texts
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2)
        if 9 * lcs_length(left, right) >= 4 * (len(left) + len(right))
    ]
    component_ids = find_connected_components(edges)
    return [component_ids.get(doc_id, doc_id) for doc_id in range(len(texts))]


def compute_class_ids(documents_df, similarity=SimilarityConfig()):
    return [
        row[1]
        for row in collect_sorted_tuples(
            NearDuplicates(documents_df, similarity).classes()
        )
    ]


def generate_near_duplicates():
    """Generate copies at varying edit distances, a chain of edits, and texts with a shared prefix."""
    generator, texts = TextGenerator(), []
    for length in (30, 60, 120, 400):
        original = generator.text(length)
        texts += [
            generator.edited(original, n % (2 + length // 25)) for n in range(1, 30)
        ]
    texts.append(generator.text(150))
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 2))
    prefix = generator.text(20)
    texts += [f"{prefix} {generator.text(n % 9)}" for n in range(60)]
    generator.random.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicates()
    expected = brute_force_class_ids(texts)
    assert 20 < len(set(expected)) < len(texts) - 50
    assert compute_class_ids(create_documents_df(spark, texts)) == expected


def test_clusters_match_brute_force_with_skewed_bucket_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MIN_ROWS_PER_SALT", 8)
    texts = generate_near_duplicates()
    assert compute_class_ids(
        create_documents_df(spark, texts), SingleBucketSketch()
    ) == brute_force_class_ids(texts)


def test_alignment_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    generator = TextGenerator()
    original = generator.text(200)
    prefix = generator.text(30)
    texts = [generator.edited(original, 1) for _ in range(600)] + [original] * 600
    texts += [f"{prefix} {generator.text(8)}" for _ in range(600)]
    stored_tables = []
    original_stored = near_duplicates.stored

    def store_and_record(df, name):
        stored_tables.append((name, original_stored(df, name)))
        return stored_tables[-1][1]

    monkeypatch.setattr(near_duplicates, "stored", store_and_record)
    assert compute_class_ids(create_documents_df(spark, texts)) == [0] * 1_200 + list(
        range(1_200, 1_800)
    )
    assert sum(df.count() for name, df in stored_tables if name == "pairs") < 5 * len(
        texts
    )


def test_respects_word_order_and_ignores_case_and_punctuation_at_any_length(spark):
    generator = TextGenerator()
    first = generator.text(200)
    second = generator.text(200)
    long_text = generator.text(200_000)
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        f"{first}!\n{second}.",
        "Hi, you",
        "hi YOU",
    ]
    texts += [
        long_text,
        generator.edited(long_text, 500),
        f"{long_text[: len(long_text) // 2]} {generator.text(100_000)}",
    ]
    assert compute_class_ids(create_documents_df(spark, texts)) == [
        0,
        1,
        0,
        3,
        3,
        5,
        5,
        7,
    ]


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    text = TextGenerator().text(80)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (4, f"{text} more"),
        (5, "another text"),
    ]
    rows += [(None, "no id"), (7, None), (6, None), (8, ""), (9, "?"), (10, "!")]
    result = NearDuplicates(
        add_conflicting_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    assert collect_sorted_tuples(result.classes()) == [
        *[(None, None, 1), (None, 4, 4), (4, 4, 4), (5, 4, 4), (5, 4, 4), (5, 5, 1)],
        *[(6, 6, 2), (7, 6, 2), (8, 8, 1), (9, 9, 1), (10, 10, 1)],
    ]
    expected_df = create_local_dataframe(spark, rows[3:6] + rows[7:], DOCUMENT_SCHEMA)
    assert collect_sorted_tuples(result.deduplicated()) == collect_sorted_tuples(
        add_conflicting_columns(expected_df)
    )


def test_empty_table_produces_no_clusters(spark):
    result = NearDuplicates(create_documents_df(spark, []))
    assert result.classes().isEmpty() and result.deduplicated().isEmpty()
