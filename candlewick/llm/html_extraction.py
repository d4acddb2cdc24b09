"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages with similar URLs on the same host use the same template, so the lines that two such pages
share, in order, are treated as template lines. Two refinements apply where the markup allows. A
shared line inside an article may be a coincidence, so it is removed only if most of the host's
pages share it with their neighbours. Boilerplate that varies by page, such as ads, is also removed.

Near-duplicates carry no information about the template. A run of adjacent near-duplicates of any
length is therefore treated as one page, and each is diffed against the nearest page outside the run.

Only line hashes are sorted and compared. The text itself is compressed and shuffled at most once.
"""

import json
import os.path
from collections.abc import Callable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.llm.alignment import compute_lcs_mask
from candlewick.llm.documents import annotate
from candlewick.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Line,
    extract_visible_lines,
)
from candlewick.llm.url_filter import parse_host_and_path
from candlewick.operators.lookup import Lookup
from candlewick.operators.skew import find_hot_keys
from candlewick.sources.scratch import materialize

# A page is a near-duplicate of its neighbour if the diff leaves less than this fraction of its text.
_MIN_UNIQUE_RATIO = 0.05

# A line is part of a host's template if half of its pages, and at least this many, share it.
_MIN_TEMPLATE_PAGES = 5

# Pages are deduplicated on this key, so each distinct page is diffed once.
_PAGE_KEY = ["host", "path", "version"]

_OUTLINE_SCHEMA = "hashes array<long>, sizes array<int>"
_SHARED_LINES_SCHEMA = "shared array<struct<line int, hash long>>"

# A run is a sequence of adjacent pages that are mutual near-duplicates. A chain also extends across
# one-way duplicates, where one page contains the other plus more. These columns hold the diff
# partners: the pages just outside the run (_SIDES) and just outside the chain (_FAR_SIDES).
_SIDES = ("before", "after")
_FAR_SIDES = ("far_before", "far_after")
_PAIRED_SCHEMA = (
    f"{_SHARED_LINES_SCHEMA}, votes boolean, chained boolean, {_OUTLINE_SCHEMA}, "
    + ", ".join(
        f"{side} struct<nearness int, hashes array<long>>"
        for side in _SIDES + _FAR_SIDES
    )
)


def _compute_outlines(pages: pa.Array) -> dict:
    """Return the hash and length of each page's lines. Boilerplate lines get a length of 0."""
    parsed = [extract_visible_lines(page) for page in pages.to_pylist()]
    return {
        "hashes": [
            [xxhash.xxh3_64_intdigest(text) >> 1 for text, _ in lines]
            for lines in parsed
        ],
        "sizes": [
            [len(text) * (mark != FURNITURE) for text, mark in lines]
            for lines in parsed
        ],
    }


def _compress_lines(pages: pa.Array) -> dict:
    compressor = zstandard.ZstdCompressor()
    serialized = (
        json.dumps(extract_visible_lines(page), ensure_ascii=False)
        for page in pages.to_pylist()
    )
    return {"packed": [compressor.compress(lines.encode()) for lines in serialized]}


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next page on the same host, in path order.

    Pages are range-partitioned evenly, so a large host spans many partitions. Each partition also
    receives the last page of the previous one and the first page of the next, so the boundaries do
    not affect the result. The ``slice`` column holds each page's partition id.
    """
    partitioned = outlines.repartitionByRange(*_PAGE_KEY)
    with_partition_id = materialize(
        partitioned.select(F.spark_partition_id().alias("slice"), "*")
    )
    page = F.struct(*outlines.columns)
    bounds = with_partition_id.groupBy("slice").agg(
        F.min(page).alias("first"), F.max(page).alias("last")
    )
    by_partition = Window.orderBy("slice")
    adjacent = F.array_compact(
        F.array(F.lag("last").over(by_partition), F.lead("first").over(by_partition))
    )
    overlap_rows = bounds.select("slice", adjacent.alias("across")).select(
        "slice", F.inline("across")
    )

    by_path = Window.partitionBy("slice", "host").orderBy("path", "version")
    neighbour = F.struct("path", "hashes", "sizes")
    return (
        with_partition_id.withColumn("guest", F.lit(False))
        .unionByName(overlap_rows.withColumn("guest", F.lit(True)))
        .withColumn("before", F.lag(neighbour).over(by_path))
        .withColumn("after", F.lead(neighbour).over(by_path))
        .where(~F.col("guest"))
        .drop("guest")
    )


def _diff_pages(page: dict, other: dict) -> list[tuple[int, int]] | None:
    """Return the index and hash of each line shared with ``other``, or None for a near-duplicate."""
    sizes = np.array(page["sizes"])
    shared = compute_lcs_mask(page["hashes"], other["hashes"])
    if sizes[~shared].sum() < _MIN_UNIQUE_RATIO * sizes.sum():
        return None
    return list(compress(enumerate(page["hashes"]), shared))


def _is_near_duplicate(page: dict, other: dict) -> bool:
    """Return whether ``page`` is a near-duplicate of ``other``.

    Most pages have enough unique lines for the set check to rule them out without an alignment.
    """
    other_hashes = set(other["hashes"])
    unique_size = sum(
        size
        for line_hash, size in zip(page["hashes"], page["sizes"])
        if line_hash not in other_hashes
    )
    return (
        unique_size < _MIN_UNIQUE_RATIO * sum(page["sizes"])
        and _diff_pages(page, other) is None
    )


def _find_shared_lines(page: dict) -> dict:
    """Return the lines ``shared`` with the nearest non-duplicate page outside the run or chain.

    The partner with the longer common path prefix is tried first; ties go to the preceding page.
    """
    for sides in _SIDES, _FAR_SIDES:
        partners = [page[side] for side in sides if page[side]["hashes"]]
        for other in sorted(partners, key=lambda other: -other["nearness"]):
            if (shared := _diff_pages(page, other)) is not None:
                return {"shared": shared}
    return {"shared": []}


def _pair_with_neighbours(page: dict) -> dict:
    """Diff a standalone page, or return the adjacent diff partners of a ``chained`` page.

    At a host boundary, the partner is a placeholder with no hashes.
    """
    partners = {}
    for side, far_side in zip(_SIDES, _FAR_SIDES):
        partner = {"nearness": 0, "hashes": []}
        duplicate_flags = [False]
        if other := page[side]:
            prefix_length = len(os.path.commonprefix([page["path"], other["path"]]))
            partner = {"nearness": prefix_length, "hashes": other["hashes"]}
            duplicate_flags = _is_near_duplicate(page, other), _is_near_duplicate(
                other, page
            )
        partners[side] = None if all(duplicate_flags) else partner
        partners[far_side] = None if any(duplicate_flags) else partner
    if all(partners.values()):
        return _find_shared_lines(page | partners) | {"votes": True, "chained": False}
    return page | partners | {"votes": bool(partners["before"]), "chained": True}


def _map_pages(
    pages: DataFrame, func: Callable, passthrough_cols: list[str], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each page, returning ``passthrough_cols`` plus the ``result_ddl`` fields."""
    schema = StructType(
        [*pages.select(*passthrough_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (page.as_py() for page in batch.to_struct_array())
            results = [
                {name: page[name] for name in passthrough_cols} | func(page)
                for page in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return pages.mapInArrow(map_batches, schema)


def _propagate_partners(chained: DataFrame) -> DataFrame:
    """Forward- and back-fill diff partners through each run and chain, including across partitions."""
    filled = chained
    for *sides, order, last_by in zip(
        _SIDES, _FAR_SIDES, (F.asc, F.desc), (F.max_by, F.min_by)
    ):
        prior_partitions = Window.orderBy(order("slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        within_partition = Window.partitionBy("slice").orderBy(*map(order, _PAGE_KEY))
        boundary_aggs, carry_cols, partners = [], [], {}
        for side in sides:
            sort_key = F.when(F.col(side).isNotNull(), F.struct(*_PAGE_KEY))
            last_non_null = F.last(side, ignorenulls=True)
            boundary_aggs.append(last_by(side, sort_key).alias(side))
            carry_cols.append(
                last_non_null.over(prior_partitions).alias(f"carried_{side}")
            )
            partners[side] = F.coalesce(
                last_non_null.over(within_partition), f"carried_{side}"
            )

        # Safe to broadcast: there is only one row per partition.
        carryover = (
            chained.groupBy("slice").agg(*boundary_aggs).select("slice", *carry_cols)
        )
        filled = filled.join(F.broadcast(carryover), "slice").withColumns(partners)
    return filled.select(*chained.columns)


def _align_pages(outlines: DataFrame) -> DataFrame:
    """Return each page's ``shared`` lines and its ``votes`` flag.

    The flag marks pages that count towards the host template. Only the first page of a run does.
    """
    paired = materialize(
        _map_pages(
            _with_neighbours(outlines),
            _pair_with_neighbours,
            ["slice", *_PAGE_KEY],
            _PAIRED_SCHEMA,
        )
    )
    standalone = paired.where("NOT chained").select(*_PAGE_KEY, "votes", "shared")
    chained = paired.where("chained")
    if chained.isEmpty():
        return standalone
    duplicates = _map_pages(
        _propagate_partners(chained),
        _find_shared_lines,
        [*_PAGE_KEY, "votes"],
        _SHARED_LINES_SCHEMA,
    )
    return standalone.unionByName(materialize(duplicates))


def _build_host_templates(aligned: DataFrame) -> Lookup:
    """Build each host's ``template``, which has at most twice as many lines as its average page."""
    votes = aligned.select(
        "host", F.explode(F.array_distinct("shared.hash")).alias("hash")
    )
    votes = (
        votes.groupBy("host", "hash")
        .count()
        .where(F.col("count") >= _MIN_TEMPLATE_PAGES)
    )
    page_counts = aligned.groupBy("host").agg(F.count("*").alias("pages"))
    page_counts = Lookup(
        materialize(page_counts.where(F.col("pages") >= _MIN_TEMPLATE_PAGES)), "host"
    )
    lines_by_host = (
        page_counts.onto(materialize(votes)).where("2 * count >= pages").groupBy("host")
    )
    return Lookup(
        materialize(lines_by_host.agg(F.collect_list("hash").alias("template"))), "host"
    )


def _build_shared_lines_lookup(outlines: DataFrame) -> Lookup:
    """Build a lookup of ``shared`` lines and their ``host_wide`` subset, for pages that share any."""
    aligned = _align_pages(outlines)
    host_wide = F.filter(
        "shared", lambda line: F.array_contains("template", line["hash"])
    )["line"]
    with_template = _build_host_templates(aligned.where("votes")).onto(
        aligned.where(F.size("shared") > 0)
    )
    shared_lines = with_template.select(F.struct(*_PAGE_KEY), "shared.line", host_wide)
    return Lookup(shared_lines.toDF("page", "shared", "host_wide"), "page")


def remove_boilerplate(
    lines: list[Line],
    shared: Sequence[int],
    host_wide: Sequence[int],
    trust_markup: bool = True,
) -> str:
    """Drop template lines and lines that the markup excludes, then join the rest."""
    marks = np.array([mark if trust_markup else UNMARKED for _, mark in lines])
    content_mark = ARTICLE if ARTICLE in marks else MAIN if MAIN in marks else UNMARKED
    keep_mask = marks == content_mark
    keep_mask[list(shared if content_mark == UNMARKED else host_wide)] = False
    return " ".join(text for text, _ in compress(lines, keep_mask))


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Extract the main text, returning ``(page_id, url, text, n_shared_lines)`` per input row.

    ``n_shared_lines`` counts the lines aligned with the neighbouring page. With ``trust_markup``,
    lines in menus, ads and similar elements are removed even if they are not shared. If the page
    has an ``article`` or ``main`` element, everything outside it is removed too, and only the
    host's template lines are removed inside it. Without ``trust_markup``, only the diff is used.
    Scripts, styles and hidden elements are always excluded.

    Null or empty HTML produces empty text. A page with no host, or whose only neighbours are
    near-duplicates, has no shared lines. Pages are never truncated, other columns are ignored, and
    an empty input returns no rows.
    """
    df = pages.select("page_id", "url", "html", *parse_host_and_path())
    df = df.withColumn("version", F.xxhash64("html"))

    outlines = annotate(
        df.where("host != ''"), _compute_outlines, _OUTLINE_SCHEMA, text="html"
    )
    outlines = (
        outlines.where(F.size("hashes") > 0)
        .select(*_PAGE_KEY, "hashes", "sizes")
        .distinct()
    )

    @F.arrow_udf("string")
    def extract_text(
        packed: pa.Array, shared: pa.Array, host_wide: pa.Array
    ) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        parsed = (
            json.loads(decompressor.decompress(lines.as_py())) for lines in packed
        )
        page_args = zip(
            parsed,
            *(indices.fill_null([]).to_pylist() for indices in (shared, host_wide)),
        )
        return pa.array(
            (remove_boilerplate(*args, trust_markup) for args in page_args), "string"
        )

    df = df.select("page_id", "url", "html", F.struct(*_PAGE_KEY).alias("page"))
    shared_lookup = _build_shared_lines_lookup(outlines)
    hot_keys = not shared_lookup.fits_broadcast and find_hot_keys(df, "page")
    compressed = annotate(df, _compress_lines, "packed binary", text="html").drop(
        "html"
    )
    return shared_lookup.onto(compressed, hot_keys).select(
        "page_id",
        "url",
        extract_text("packed", "shared", "host_wide").alias("text"),
        F.coalesce(F.array_size("shared"), F.lit(0)).alias("n_shared_lines"),
    )
