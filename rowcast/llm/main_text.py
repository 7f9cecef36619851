"""Extract the main text of web pages by removing what the pages of a host repeat.

The tags and words of a host's pages are concatenated into a suffix array, which shows the long
substrings that distinct pages share. Articles repeat too, as quotations and copies, so a covered
block is boilerplate only if nearly all pages have it, or if it stands in a slot of the layout where
the host's pages mostly repeat. The unique runs remain. Pages are read in parts, whose counts are
added up by host before anything is decided.

Repetition cannot show what a host has only once, such as a reader's comment or the menu of its only
page. A check of the markup follows for those. It drops what is named as furniture, and what lies
outside the article. A page that declares no article has it where the host has most of its own text.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from rowcast.llm import urls
from rowcast.llm.columns import limit_arrow_batch_size
from rowcast.llm.kernels.alignment import is_in
from rowcast.llm.kernels.markup import ARTICLE, UNDECLARED, Block, parse_blocks
from rowcast.llm.kernels.suffix_array import (
    page_support,
    window_minimizers,
    count_pages_per_window,
)
from rowcast.llm.kernels.words import (
    Sequences,
    Words,
    lengths_to_offsets,
    to_list_array,
)
from rowcast.operators.lookups import attach, salted_join
from rowcast.storage import materialize_bucketed, materialize_with_shuffle_cleanup

# What a page weighs in a task apart from its HTML.
PAGE_OVERHEAD_BYTES = 256
# How much HTML a task reads the pages of, and how much it adds up the windows of.
TASK_BYTES = 8 * 2**20
BUCKET_BYTES = 24 * 2**20
EXTRACTED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "n_repeated_blocks": pa.int32(),
        "n_marked_blocks": pa.int32(),
    }
)
MINIMIZERS_SCHEMA = "part bigint, bucket bigint, marks array<int>"
WINDOWS_SCHEMA = (
    "part bigint, bucket bigint, windows array<bigint>, counts array<bigint>"
)
COVERAGE_SCHEMA = (
    "part bigint, host bigint, block bigint, slot bigint, is_counted boolean, opens_slot boolean, "
    "is_prose boolean, is_heading boolean, is_declared boolean, "
    "n_words bigint, n_repeated bigint, n_everywhere bigint, n_pages bigint"
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """What counts as repeated by a host.

    A repeat has ``min_tokens`` tags and words. A slot is part of the template if repeats cover
    ``slot_share`` of its words. A block is everywhere if ``page_share`` of the pages have it. To
    remove anything on that ground, or from a declared article, takes ``min_pages`` pages.
    """

    min_tokens: int = 8
    slot_share: float = 0.75
    page_share: float = 0.9
    min_pages: int = 8

    def coverage(self, part: pa.Table, shared: pa.Table) -> pa.Table:
        """How many words of each block of a part repeat, given the windows ``shared`` beyond it."""
        pages = _PagePartition(part)
        tokens, bounds = pages.tokens()
        windows, counts = _flatten_list_columns(shared, "windows", "counts")
        support = page_support(
            tokens, self.min_tokens, (windows.view(np.uint64), counts)
        )

        def n_covered(min_support: int | np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(support >= min_support)[bounds])[1::2]

        slots = np.array([block.slot for block in pages.blocks], np.int64)
        owners = Sequences(slots, pages.bounds).owners
        opens_slot = np.zeros(len(slots), bool)
        opens_slot[np.unique(owners * 2**32 + slots, return_index=True)[1]] = True
        hosts, sizes = _flatten_list_columns(shared, "hosts", "sizes")
        n_pages = sizes[np.searchsorted(hosts, pages.hosts)]
        nearly_all = np.maximum(self.min_pages, self.page_share * n_pages)
        return _with_partition_key(
            part,
            host=pages.hosts[owners],
            block=np.arange(len(slots)),
            slot=slots,
            is_counted=pages.is_counted(shared)[owners],
            opens_slot=opens_slot,
            is_prose=np.array([block.is_prose for block in pages.blocks], bool),
            is_heading=np.array([block.is_heading for block in pages.blocks], bool),
            is_declared=np.array(
                [block.standing != UNDECLARED for block in pages.blocks], bool
            ),
            n_words=np.diff(bounds)[1::2],
            n_repeated=n_covered(2),
            n_everywhere=n_covered(nearly_all[tokens.owners]),
            n_pages=n_pages[owners],
        )

    def verdicts(self, blocks: DataFrame) -> DataFrame:
        """Whether each block ``is_boilerplate``, by the coverage of all blocks of its host.

        The main slot has the most unique prose, and is ``dominant`` if that is over half of it.
        Neither that slot nor a heading is part of the template, even among copies.
        """
        slots = (
            blocks.filter("is_counted")
            .groupBy("host", "slot")
            .agg(
                expr("sum(if(is_prose, n_words, 0)) AS n_prose"),
                expr("sum(if(is_prose, n_words - n_repeated, 0)) AS n_unique"),
                expr("sum(n_repeated) / greatest(sum(n_words), 1) AS covered_share"),
                expr("count_if(opens_slot) AS n_slot_pages"),
                expr("count_if(2 * n_repeated < n_words) AS n_own_blocks"),
            )
        )
        slots = materialize_with_shuffle_cleanup(slots, "slots")
        hosts = slots.groupBy("host").agg(
            expr("max(struct(n_unique, n_prose, slot)).slot AS main"),
            expr("2 * max(n_unique) > sum(n_unique) AS main_dominates"),
            expr("sum(n_own_blocks) AS n_own_blocks"),
        )
        layout = salted_join(slots.drop("n_own_blocks"), hosts, ["host"])
        is_covered = 2 * col("n_repeated") >= col("n_words")
        is_proven = ~col("is_declared") | (col("n_slot_pages") >= self.min_pages)
        is_content = expr("slot = main OR is_heading")
        in_template = (col("covered_share") > self.slot_share) & is_proven & ~is_content
        # If the pages have next to nothing of their own, what is everywhere is their article.
        has_own_text = 2 * col("n_own_blocks") >= col("n_pages")
        is_everywhere = has_own_text & (
            col("n_everywhere") > self.slot_share * col("n_words")
        )
        return attach(
            blocks, layout, ["host", "slot"], n_keys=slots.count(), row_bytes=72
        ).select(
            "part",
            "block",
            (is_everywhere | (is_covered & in_template)).alias("is_boilerplate"),
            expr("if(main_dominates, main, NULL) AS dominant"),
        )


class _PagePartition:
    """The ``distinct`` pages among some rows, in an order that does not depend on the rows'."""

    def __init__(self, rows: pa.Table):
        digests = np.array(rows["digest"].to_pylist(), object)
        self.digests, firsts, self.page_of_row = np.unique(
            digests, return_index=True, return_inverse=True
        )
        self.distinct = [
            _deserialize_blocks(page)
            for page in rows["blocks"].take(firsts).to_pylist()
        ]
        self.hosts = rows["host"].to_numpy()[firsts]
        self.blocks = [block for page in self.distinct for block in page]
        self.bounds = lengths_to_offsets([len(page) for page in self.distinct])

    def is_counted(self, census: pa.Table) -> np.ndarray:
        """Which pages count here, and not as a copy in another part."""
        counted = set(*_flatten_list_columns(census, "counted"))
        return np.array([digest in counted for digest in self.digests], bool)

    def tokens(self) -> tuple[Sequences, np.ndarray]:
        """Each page's tags and words, and where the tags and the words of each block start.

        Every host has tokens of its own, so nothing repeats from one host to another.
        """
        pieces = [
            piece for block in self.blocks for piece in (block.markup, block.text)
        ]
        tokens = Words.of(pa.array(pieces, pa.large_string())).hashed()
        bounds = tokens.bounds[2 * self.bounds]
        hosts = np.repeat(self.hosts.view(np.uint64), np.diff(bounds))
        return Sequences(tokens.values ^ hosts, bounds), tokens.bounds


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    part_bytes: int = 4 * 2**20,
    part_pages: int = 400,
) -> DataFrame:
    """The main text of ``pages``, which have ``page_id``, ``url`` and ``html``.

    Every row gives one: ``page_id``, ``url``, ``text`` with one line per block, and how many blocks
    went as repeats (``n_repeated_blocks``) and then for their markup (``n_marked_blocks``).

    The pages of each partition are ordered by host and cut into parts of ``part_pages`` pages or
    ``part_bytes`` of HTML. These only bound a task's memory: every page is judged by the counts of
    its whole host. Parts are stored once and never shuffled; counts and verdicts travel to them.

    Pages are read whole. Null or empty HTML gives an empty text. Pages without a host form one.
    Rows with equal blocks count as one page, and get the same text. Other columns are ignored.
    """

    def cover(part: pa.Table, shared: pa.Table) -> pa.Table:
        return boilerplate.coverage(part, shared)

    sources = pages.select(
        "page_id",
        "url",
        xxhash64(urls.host("url")).alias("host"),
        (zeroifnull(octet_length("html")) + PAGE_OVERHEAD_BYTES).alias("n_bytes"),
        make_valid_utf8("html").alias("html"),
    )
    n_bytes = sources.agg(F.sum("n_bytes")).first()[0] or 0
    parsed = _parse_pages(sources, part_bytes, part_pages)
    parsed = materialize_bucketed(parsed, "pages", "part", n_bytes // TASK_BYTES + 1)
    parts = parsed.drop("page_id", "url")
    census = materialize_with_shuffle_cleanup(_count_host_pages(parsed), "census")
    shared = _find_shared_windows(
        parts, census, boilerplate.min_tokens, n_bytes // BUCKET_BYTES + 1
    )
    blocks = _cogroup_by_partition(
        parts,
        shared.unionByName(census, allowMissingColumns=True),
        cover,
        COVERAGE_SCHEMA,
    )
    verdicts = boilerplate.verdicts(materialize_with_shuffle_cleanup(blocks, "blocks"))
    schema = parsed.select("page_id", "url").schema.toDDL()
    schema += ", text string, n_repeated_blocks int, n_marked_blocks int"
    return _cogroup_by_partition(parsed, verdicts, _extract_partition_text, schema)


def _parse_pages(sources: DataFrame, part_bytes: int, part_pages: int) -> DataFrame:
    """The pages with their ``part``, their ``blocks``, and a ``digest`` of those and the host."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_pages, n_bytes = None, 0, 0
        for batch in batches:
            parts = []
            for row, size in zip(
                batch["row"].to_pylist(), batch["n_bytes"].to_pylist()
            ):
                if part is None or n_pages >= part_pages or n_bytes + size > part_bytes:
                    part, n_pages, n_bytes = row, 0, 0
                n_pages, n_bytes = n_pages + 1, n_bytes + size
                parts.append(part)
            blocks = [
                _serialize_blocks(parse_blocks(html.as_py() or ""))
                for html in batch["html"]
            ]
            named = batch.select(kept).append_column(
                "part", pa.array(parts, pa.int64())
            )
            yield named.append_column("blocks", pa.array(blocks, pa.binary()))

    limit_arrow_batch_size(sources.sparkSession)
    kept = ["page_id", "url", "host"]
    schema = f"{sources.select(kept).schema.toDDL()}, part bigint, blocks binary"
    return (
        sources.sortWithinPartitions("host")
        .withColumn("row", monotonically_increasing_id())
        .mapInArrow(parse, schema)
        .withColumn("digest", expr("unhex(md5(concat(binary(string(host)), blocks)))"))
    )


def _count_host_pages(pages: DataFrame) -> DataFrame:
    """Per part, its ``hosts`` in order, their ``sizes`` in distinct pages, and those ``counted``.

    Copies may lie in many parts, and each page is counted in only one.
    """
    homes = pages.groupBy("host", "digest").agg(F.min("part").alias("part"))
    counted = homes.groupBy("part").agg(collect_list("digest").alias("counted"))
    return (
        pages.select("part", "host")
        .distinct()
        .join(homes.groupBy("host").count(), "host")
        .groupBy("part")
        .agg(expr("sort_array(collect_list(struct(host, count))) AS hosts"))
        .selectExpr("part", "hosts.host AS hosts", "hosts.count AS sizes")
        .join(counted, "part", "left")
    )


def _find_shared_windows(
    parts: DataFrame, census: DataFrame, n_tokens: int, n_buckets: int
) -> DataFrame:
    """Per part, its ``windows`` of tokens that other parts have too, with the host's ``counts``.

    There is a window for every token, and few repeat. So the parts first compare the marks of their
    windows, and count their pages only for the windows whose mark another part has. Both are dealt
    by hash into buckets, which get at most one entry from each part however common a window is.
    """

    def mark(part: pa.Table) -> pa.Table:
        marks = np.unique_counts(
            window_minimizers(_PagePartition(part).tokens()[0], n_tokens)
        ).values
        buckets, lists = _collect_lists_by_key(
            (marks >> 32) % n_buckets, marks=marks.astype(np.int32)
        )
        return _with_partition_key(part, bucket=buckets, **lists)

    def match(bucket: pa.Table) -> pa.Table:
        (marks,) = _flatten_list_columns(bucket, "marks")
        _, kinds, counts = np.unique(marks, return_inverse=True, return_counts=True)
        return _group_shared_by_partition(bucket, counts[kinds] > 1, marks=marks)

    def count(part: pa.Table, shared: pa.Table) -> pa.Table:
        own = _PagePartition(part)
        tokens = own.tokens()[0]
        chosen = is_in(
            window_minimizers(tokens, n_tokens).astype(np.int32),
            *_flatten_list_columns(shared, "marks"),
        )
        windows, counts = count_pages_per_window(
            tokens, n_tokens, own.is_counted(shared), chosen
        )
        windows = windows.view(np.int64)
        buckets, lists = _collect_lists_by_key(
            windows % n_buckets, windows=windows, counts=counts
        )
        return _with_partition_key(part, bucket=buckets, **lists)

    def add_up(bucket: pa.Table) -> pa.Table:
        windows, counts = _flatten_list_columns(bucket, "windows", "counts")
        kinds = np.unique(windows, return_inverse=True)[1]
        totals = np.bincount(kinds, counts).astype(np.int64)[kinds]
        return _group_shared_by_partition(
            bucket, totals > np.maximum(counts, 1), windows=windows, counts=totals
        )

    marked = parts.groupBy("part").applyInArrow(mark, MINIMIZERS_SCHEMA)
    matched = materialize_with_shuffle_cleanup(
        marked.groupBy("bucket").applyInArrow(match, MINIMIZERS_SCHEMA), "marks"
    )
    counted = _cogroup_by_partition(
        parts,
        matched.unionByName(census, allowMissingColumns=True),
        count,
        WINDOWS_SCHEMA,
    )
    return materialize_with_shuffle_cleanup(
        counted.groupBy("bucket").applyInArrow(add_up, WINDOWS_SCHEMA), "windows"
    )


def _cogroup_by_partition(
    pages: DataFrame,
    others: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        pages.groupBy("part")
        .cogroup(others.groupBy("part"))
        .applyInArrow(function, schema)
    )


def _group_shared_by_partition(
    bucket: pa.Table, is_shared: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """The shared entries of a bucket, listed by the part that sent them."""
    lengths = bucket[next(iter(columns))].combine_chunks().value_lengths()
    senders = np.repeat(bucket["part"].to_numpy(), lengths)[is_shared]
    parts, lists = _collect_lists_by_key(
        senders, **{name: each[is_shared] for name, each in columns.items()}
    )
    number = np.full(len(parts), bucket["bucket"][0].as_py())
    return pa.table({"part": parts, "bucket": number, **lists})


def _collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The distinct keys, and the columns with one list for each."""
    order = np.argsort(keys)
    names, sizes = np.unique(keys.astype(np.int64), return_counts=True)
    return names, {
        name: to_list_array(column[order], sizes) for name, column in columns.items()
    }


def _flatten_list_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """For each of these columns, its lists laid end to end."""
    return [
        rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]


def _with_partition_key(part: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """These columns, after the number of the part."""
    n_rows = len(next(iter(columns.values())))
    return pa.table({"part": np.full(n_rows, part["part"][0].as_py())} | columns)


def _extract_partition_text(part: pa.Table, verdicts: pa.Table) -> pa.Table:
    """The ``page_id`` and ``url`` of a part's rows, with the columns of ``EXTRACTED``."""
    pages = _PagePartition(part)
    verdicts = verdicts.sort_by("block")
    per_page = np.split(verdicts["is_boilerplate"].to_numpy(), pages.bounds[1:-1])
    dominant = verdicts["dominant"].to_pylist()
    results = [
        _remove_boilerplate(page, is_boilerplate, dominant[first] if page else None)
        for page, is_boilerplate, first in zip(pages.distinct, per_page, pages.bounds)
    ]
    columns = (
        pa.array(results, pa.struct(EXTRACTED_SCHEMA)).take(pages.page_of_row).flatten()
    )
    names = ["page_id", "url", *EXTRACTED_SCHEMA.names]
    return pa.table([part["page_id"], part["url"], *columns], names=names)


def _remove_boilerplate(
    page: Sequence[Block], is_boilerplate: np.ndarray, main_slot: int | None
) -> tuple[str, int, int]:
    """The text of the blocks that are neither repeats nor outside the article."""
    kept = [
        block.text
        for block, repeats, is_inside in zip(
            page, is_boilerplate, _article_block_mask(page, main_slot)
        )
        if is_inside and not repeats and not block.is_furniture
    ]
    n_repeated = int(is_boilerplate.sum())
    return "\n".join(kept), n_repeated, len(page) - n_repeated - len(kept)


def _article_block_mask(page: Sequence[Block], main_slot: int | None) -> list[bool]:
    """Which blocks lie in a declared article, or else in the elements that hold the main slot."""
    inside = [block.slot == main_slot for block in page]
    if not any(inside) or any(block.standing == ARTICLE for block in page):
        return [
            block.standing != UNDECLARED or block.is_heading or not block.is_links
            for block in page
        ]
    parent_depth = page[inside.index(True)].depth - 1
    joined = [
        later
        for later in range(1, len(page))
        if page[later].shared_depth >= parent_depth
    ]
    for later in [*joined, *reversed(joined)]:
        inside[later - 1] = inside[later] = inside[later - 1] or inside[later]
    # The title often stands before the element that holds the text.
    first = inside.index(True)
    titles = [
        at
        for at in range(first + 1)
        if page[at].is_heading and not page[at].is_furniture
    ]
    inside[max(titles, default=first)] = True
    return [
        is_inside
        and (block.is_heading or block.slot == main_slot or not block.is_links)
        for block, is_inside in zip(page, inside)
    ]


def _serialize_blocks(blocks: list[Block]) -> bytes:
    return json.dumps(blocks, ensure_ascii=False, separators=(",", ":")).encode()


def _deserialize_blocks(packed: bytes) -> list[Block]:
    return [Block(*fields) for fields in json.loads(packed)]
