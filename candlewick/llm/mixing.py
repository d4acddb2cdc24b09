"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. With weight ``w``, block ``k`` (0-based)
is released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot goes to
the released block with the earliest deadline. After any ``t`` slots, each source's block count
differs from ``w * t`` by less than one, so the target mixture holds throughout training.

Weights and blocks are DataFrames, so any number of sources is supported. Slots are partitioned into
spans. The length of the ready queue does not depend on which blocks are scheduled, and it
determines which blocks carry over to the next span, so each span is scheduled independently. When
there are more sources than slots in a span, sources of equal weight and length are served
round-robin in a single stream with their combined weight, which keeps each block within its own
scheduling window. The implementation uses only built-in DataFrame functions.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick import settings
from candlewick.llm.documents import columns_except
from candlewick.operators.lookup import Lookup
from candlewick.operators.running import RunningWindowSpec, with_running_totals
from candlewick.sources.scratch import materialize

# Relative weights by source. In a mapping, the None key covers all null and unlisted sources.
# A DataFrame has one ``(source, weight)`` row per source and treats null as a regular source.
Weights = Mapping[str | None, float] | DataFrame

# Weights in a mapping must reduce to integers whose sum (the period) is at most this many slots.
MAX_PERIOD = 10_000

# DataFrame weights are normalized, scaled to a double's precision and rounded up to integers.
_TABLE_WEIGHT_SCALE = 2**52

# Minimum number of slots per span. Spans are widened when there are more streams than this.
_SPAN_WIDTH = 256

# Batch size for generating blocks. Smaller batches do not justify a separate task.
_BLOCKS_PER_BATCH = 5000

# A section is a contiguous part of one lane's shuffled rows that is small enough for one task.
_SECTION_KEY = "lane", "range", "piece"

_SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "on_target",
)


def _document_size(size_col: str | None) -> Column:
    """Return the document size: ``size_col`` clamped to at least 1, or 1 if no column is given."""
    min_size = F.lit(1).cast("long")
    return (
        F.greatest(F.col(size_col).cast("long"), min_size) if size_col else min_size
    ).alias("size")


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 2.0,
    size: str | None = None,
) -> DataFrame:
    """Return ``(source, weight)`` rows for temperature sampling.

    Weights are proportional to each source's document count, or total ``size``, raised to
    ``exponent``. An exponent below 1 prevents large sources from dominating. Each weight is capped
    at ``max_boost`` times the source's natural share so that it is not exhausted early, and the
    excess is redistributed. Every source with documents, including null, gets a positive weight.
    """
    doc_sizes = docs.select(
        F.col("source").cast("string").alias("source"), _document_size(size)
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    share = F.col("size") / (source_sizes.agg(F.sum("size")).first()[0] or 1)
    tempered = share**exponent
    max_weight = max_boost * share

    # Iterate, because redistributing the excess may push more sources to their cap.
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = scale * tempered >= max_weight
        capped_count, capped_total, uncapped_total = source_sizes.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_weight)),
            F.sum(F.when(~is_capped, tempered)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_total:
            return source_sizes.select(
                "source", F.least(scale * tempered, max_weight).alias("weight")
            )
        scale = (1 - (capped_total or 0)) / uncapped_total
        prev_capped_count = capped_count


def _to_integer_weights(weights: list[float]) -> list[int]:
    """Convert weights, read as exact decimals, to the smallest integers with the same ratios."""
    if not weights or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    if period > MAX_PERIOD:
        raise ValueError(f"round the weights to whole parts of {MAX_PERIOD} or fewer")
    return [int(weight / total * period) for weight in exact_weights]


def _source_key(source: Column) -> Column:
    """Return ``lane``, a non-null source key that sorts by name with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1")).alias(
        "lane"
    )


def _parts(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return ``(lane, part)`` for each positive weight, where ``part`` is the integer weight."""
    if isinstance(weights, Mapping):
        names = [name for name in weights if weights[name]]
        int_weights = _to_integer_weights([weights[name] for name in names])
        exploded = spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit(int_weights))
        )
        name = F.get(F.lit(names), F.col("pos"))
        return exploded.select(
            _source_key(name), F.col("col").cast("long").alias("part")
        )

    weight = F.col("weight").cast("double")
    duplicate_count_expr = F.count("*") - F.count_distinct(_source_key(F.col("source")))
    total, min_weight, duplicate_count = weights.agg(
        F.sum(weight), F.min(weight), duplicate_count_expr
    ).first()
    if duplicate_count or (
        total is not None and (min_weight < 0 or not 0 < total < math.inf)
    ):
        raise ValueError(
            "weights must be one per source, finite, not negative, and not all 0"
        )
    int_weight = F.ceil(weight / F.lit(total) * _TABLE_WEIGHT_SCALE)
    return weights.filter(weight > 0).select(
        _source_key(F.col("source")), int_weight.alias("part")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _scheduling_window(
    block: Column, weight: Column, period: int
) -> tuple[Column, Column]:
    """Return a block's release slot (inclusive) and deadline slot (exclusive)."""
    start = block.cast("decimal(19, 0)") * period
    return _integer_divide(start, weight), _integer_divide(
        start + period + weight - 1, weight
    )


def _assign_streams(lanes: DataFrame, take_turns: bool) -> DataFrame:
    """Add each lane's ``stream``, the stream's size (``members``) and its ``member`` index."""
    if not take_turns:
        return lanes.withColumns(
            {"stream": F.col("lane"), "member": F.lit(0), "members": F.lit(1)}
        )
    lanes = lanes.withColumn("stream", F.concat_ws(":", "part", "last"))
    stream_sizes = Lookup(
        lanes.groupBy("stream").agg(F.count("*").alias("members")), "stream"
    )
    member_spec = RunningWindowSpec(
        "lane", ["lane"], lambda running: {"member": running.count - 1}
    )
    return materialize(
        stream_sizes.onto(with_running_totals(lanes, "stream", member_spec))
    )


def _explode_blocks(
    block_ranges: DataFrame, start: Column, num_partitions: int
) -> DataFrame:
    """Explode each ``lane`` row into one row per ``block``, from ``start`` through ``last``."""
    first, last = F.col("first"), F.col("last")
    batch_starts = F.explode(F.sequence(start, last, F.lit(_BLOCKS_PER_BATCH)))
    batches = block_ranges.withColumn("first", batch_starts).repartition(
        num_partitions, "lane", "first"
    )
    block = F.explode(F.sequence(first, F.least(first + _BLOCKS_PER_BATCH - 1, last)))
    return batches.withColumn("block", block)


def _build_blocks(streams: DataFrame, period: int, num_partitions: int) -> DataFrame:
    """Generate each lane's blocks through ``last``, with their scheduling windows in the stream."""
    index_in_stream = F.col("block") * F.col("members") + F.col("member")
    release, deadline = _scheduling_window(
        index_in_stream, F.col("part") * F.col("members"), period
    )
    item = F.struct(
        "lane", "block", "part", (F.col("block") == F.col("last")).alias("unfilled")
    )
    blocks = _explode_blocks(streams, F.lit(0), num_partitions).select(
        item, "stream", release, deadline
    )
    return blocks.toDF("item", "stream", "release", "deadline")


def _enqueue_blocks(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Add each block's ``number`` in release order and the ``idle`` slot count before its release.

    A slot is idle when the ready queue is empty, which only happens after a source is exhausted.
    """
    range_partitioned = blocks.repartitionByRange(num_partitions, "release", "stream")
    slice_window = Window.partitionBy("slice").orderBy("release", "stream")
    sliced = materialize(range_partitioned.withColumn("slice", F.spark_partition_id()))
    sliced = sliced.withColumn("index", F.row_number().over(slice_window) - 1)
    max_gap = F.max(F.col("release") - F.col("index"))
    slice_offset = F.col("before")

    # The unpartitioned window is safe because its input has only one row per slice.
    preceding_slices = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy("slice")
        .agg(F.count("*").alias("blocks"), max_gap.alias("gap"))
        .withColumn(
            "before", F.coalesce(F.sum("blocks").over(preceding_slices), F.lit(0))
        )
        .select(
            "slice",
            slice_offset,
            F.max(F.col("gap") - slice_offset).over(preceding_slices).alias("idle"),
        )
    )
    return sliced.join(F.broadcast(offsets), "slice").select(
        *blocks.columns,
        (slice_offset + F.col("index")).alias("number"),
        F.greatest("idle", max_gap.over(slice_window) - slice_offset).alias("idle"),
    )


def _allocate_first_fit(
    requests: DataFrame, span_width: int, num_partitions: int, urgent_first: bool
) -> DataFrame:
    """Assign each request the first free ``place`` in its span at or after ``earliest``, or -1.

    Requests are processed by deadline: ascending if ``urgent_first``, otherwise descending.
    """

    def allocate(acc: Column, earliest: Column) -> Column:
        def mark_allocated(pos: Column) -> Column:
            free = F.when(pos > 0, F.overlay(acc.free, F.lit("x"), pos)).otherwise(
                acc.free
            )
            return F.struct(
                free.alias("free"), F.array_append(acc.given, pos - 1).alias("given")
            )

        return F.transform(
            F.array(F.position(F.lit("."), acc.free, earliest + 1)), mark_allocated
        )[0]

    initial_state = F.struct(F.repeat(F.lit("."), span_width), F.array())
    initial_state = initial_state.cast("struct<free: string, given: array<int>>")
    request = F.struct(
        "deadline", "stream", *columns_except(requests, "deadline", "stream", "span")
    )
    return (
        requests.repartition(num_partitions, "span")
        .groupBy("span")
        .agg(F.sort_array(F.collect_list(request), urgent_first).alias("claim"))
        .withColumn(
            "place", F.aggregate("claim.earliest", initial_state, allocate)["given"]
        )
        .select("span", F.inline(F.arrays_zip("claim", "place")))
        .select("span", "claim.*", "place")
    )


def _count_queue_waits(
    queue: DataFrame, span_width: int, num_blocks: int, num_partitions: int
) -> DataFrame:
    """Return ``(number, waits)``: how many span boundaries each carried-over block waits past.

    The queue always retains the blocks with the latest deadlines. A block is therefore still
    queued if the minimum queue length since its release leaves room for it in addition to the
    lower-priority blocks.
    """
    min_length = F.min(F.col("number") - F.col("start"))
    backlog = F.max("number") + 1 - (F.col("span") + 1) * span_width
    span_stats = queue.groupBy("span").agg(
        min_length.alias("shortest"), backlog.alias("left")
    )

    reverse_window = Window.partitionBy("span").orderBy(F.desc("number"))
    min_length_since_release = min_length.over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deadline_span = _integer_divide(
        F.least(F.col("deadline") - F.col("idle"), F.lit(num_blocks)) - 1, span_width
    )
    crossed_spans = F.posexplode(F.sequence("span", deadline_span - 1)).alias(
        "passed", "span"
    )
    crossings = (
        queue.withColumn("since", min_length_since_release)
        .filter(deadline_span > F.col("span"))
        .select("number", "deadline", "stream", "since", crossed_spans)
        .join(span_stats, "span")
    )
    min_length_in_span = F.when(F.col("passed") == 0, F.col("since")).otherwise(
        F.col("shortest")
    )
    capacity = F.min(F.least("left", min_length_in_span)).over(
        Window.partitionBy("number").orderBy("span")
    )
    earliest = (span_width - capacity).alias("earliest")
    requests = crossings.select("span", "deadline", "stream", "number", earliest)
    allocations = _allocate_first_fit(
        requests.filter(F.col("earliest") < span_width),
        span_width,
        num_partitions,
        urgent_first=False,
    )
    return (
        allocations.filter("place >= 0")
        .groupBy("number")
        .agg(F.count("*").alias("waits"))
    )


def _assign_slots(lanes: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(lane, block, part, unfilled, slot)`` per block, and the total integer weight."""
    totals = lanes.agg(F.count("*"), F.sum("part"), F.sum(F.col("last") + 1)).first()
    num_sources, period, num_blocks = (total or 1 for total in totals)
    streams = _assign_streams(lanes, take_turns=num_sources > _SPAN_WIDTH)
    num_partitions = min(
        settings.shuffle_partitions(lanes.sparkSession),
        num_blocks // _BLOCKS_PER_BATCH + 1,
    )

    # At most one block per stream is queued, so every full span of this width contains a release.
    span_width = max(_SPAN_WIDTH, streams.select("stream").distinct().count() + 1)
    start, span = F.col("start"), F.col("span")
    queue = _enqueue_blocks(
        _build_blocks(streams, period, num_partitions), num_partitions
    )
    queue = queue.withColumn("start", F.col("release") - F.col("idle"))
    queue = materialize(queue.withColumn("span", _integer_divide(start, span_width)))

    earliest = F.greatest(start - span * span_width, F.lit(0)).alias("earliest")
    requests = (
        queue.join(
            _count_queue_waits(queue, span_width, num_blocks, num_partitions),
            "number",
            "left",
        )
        .withColumn("span", span + F.coalesce("waits", F.lit(0)))
        .select("span", "deadline", "stream", "item", "idle", earliest)
    )
    slot = (span * span_width + F.col("place") + F.col("idle")).alias("slot")
    allocations = _allocate_first_fit(
        requests, span_width, num_partitions, urgent_first=True
    )
    return materialize(allocations.select("item.*", slot)), period


def _with_range_buckets(df: DataFrame) -> DataFrame:
    """Add ``range`` and ``piece`` columns that split the ``draw`` order into task-sized buckets.

    The high bits of the ``draw`` hash give uniform ranges. A hot key, caused by many duplicate or
    null ids, starts its own range, and its rows are salted across the first pieces of that range.
    """
    spark = df.sparkSession
    shuffle_key = F.col("draw")
    num_partitions = settings.shuffle_partitions(spark)
    low_bits = 64 - (4 * num_partitions).bit_length()
    range_start = F.shiftleft(F.shiftright(shuffle_key, low_bits), low_bits)
    df = df.withColumn("piece", F.lit(num_partitions))

    # At most 2 * num_partitions keys can exceed the threshold, so they are safe to collect.
    hot_key_threshold = max(
        settings.HOT_KEY_MIN_ROWS.get(spark), df.count() // (2 * num_partitions)
    )
    hot_key_counts = (
        df.groupBy("draw").count().filter(F.col("count") > hot_key_threshold)
    )
    if hot_keys := [row.draw for row in hot_key_counts.collect()]:
        # Duplicate rows differ only by physical position, so the salt is nondeterministic.
        # Materialize it so that retried tasks read the same values.
        salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(num_partitions))
        salted = materialize(
            df.filter(shuffle_key.isin(hot_keys)).withColumn("piece", salt)
        )
        df = df.filter(~shuffle_key.isin(hot_keys)).unionByName(salted)
        range_start = F.greatest(
            range_start,
            F.array_max(F.filter(F.lit(hot_keys), lambda key: key <= shuffle_key)),
        )
    return df.withColumn("range", range_start)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(_cumulative_window(window)) - F.col("size")


def _build_block_markers(df: DataFrame, slots: DataFrame, block_size: int) -> DataFrame:
    """Build a ``mark`` row for each block overlapping a section, with its offset ``within`` it."""
    section_offset = F.col("earlier")
    lane_window = Window.partitionBy("lane").orderBy("range", "piece")
    sections = (
        df.groupBy(*_SECTION_KEY)
        .agg(F.sum("size").alias("size"))
        .withColumn("earlier", _preceding_size(lane_window))
        .withColumn(
            "last", _integer_divide(section_offset + F.col("size") - 1, block_size)
        )
    )
    num_partitions = settings.shuffle_partitions(df.sparkSession)
    blocks = _explode_blocks(
        sections, _integer_divide(section_offset, block_size), num_partitions
    )

    # Use a left join: Spark estimates one block per section, so an inner join would broadcast them.
    return blocks.join(slots, ["lane", "block"], "left").select(
        *_SECTION_KEY,
        (F.col("block") * block_size - section_offset).alias("within"),
        F.struct("earlier", "block", "part", "slot").alias("mark"),
    )


def _assign_rows_to_blocks(
    df: DataFrame, slots: DataFrame, block_size: int
) -> DataFrame:
    """Return each ``row`` with its ``block``, ``part``, ``slot`` and ``rank``.

    The rank is the total size of the preceding rows in the ``lane``, in shuffled order. It is
    computed as a running total within the section plus the section's offset. Block markers are
    unioned with the rows and forward-filled, because joining on block would reshuffle the text.
    """
    df = _with_range_buckets(df)
    section_window = Window.partitionBy(*_SECTION_KEY)
    markers_first_window = section_window.orderBy("within", F.asc_nulls_first("size"))
    return (
        df.unionByName(
            _build_block_markers(df, slots, block_size), allowMissingColumns=True
        )
        .withColumn(
            "within",
            F.coalesce("within", _preceding_size(section_window.orderBy("draw"))),
        )
        .withColumn(
            "mark",
            F.last("mark", ignorenulls=True).over(
                _cumulative_window(markers_first_window)
            ),
        )
        .filter(F.col("size").isNotNull())
        .select(
            "row", "mark.*", (F.col("mark.earlier") + F.col("within")).alias("rank")
        )
    )


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Add each row's position in the training order, overwriting columns with the same names.

    - ``target_weight`` is the source's target share, and ``block`` the block index in that source.
    - ``release`` and ``deadline`` bound the block's scheduling window; ``slot`` is its assignment.
    - ``position`` is ``slot * block_size`` plus the row's offset within its block.
    - ``on_target`` is true until the first slot whose source cannot fill it. The schedule has no
      gaps up to that slot; after it, the remaining sources continue at their own rates.

    Weights, blocks and positions are measured in documents, or in the units of the ``size`` column,
    such as tokens. In that case a document belongs to the block in which it starts, so a source may
    be further ahead by the remainder of one document. Sizes that are null or below 1 count as 1.

    No rows are dropped or duplicated. Sources with weight 0 get nulls and are not on target. The
    same applies to unlisted sources, unless ``weights`` is a mapping with a None key. Document text
    does not affect the order. Rows with duplicate or null ids get adjacent positions in unspecified
    order. Empty input returns no rows.
    """
    int_weights = _parts(docs.sparkSession, weights)
    source = F.col("source").cast("string")
    if isinstance(weights, Mapping):
        source = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
    keyed_docs = docs.select(
        F.struct(*columns_except(docs, *_SCHEDULE_COLUMNS)).alias("row"),
        _source_key(source),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        _document_size(size),
    )

    # The offset just past a lane's last document falls in the first block it cannot fill.
    lane_sizes = keyed_docs.groupBy("lane").agg(F.sum("size").alias("size"))
    last_block = _integer_divide(F.coalesce("size", F.lit(0)), block_size).alias("last")
    lanes = materialize(
        int_weights.join(lane_sizes, "lane", "left").select("lane", "part", last_block)
    )
    slots, period = _assign_slots(lanes)
    first_unfilled_slot = slots.filter("unfilled").agg(F.min("slot")).first()[0]

    weight, slot = F.col("part"), F.col("slot")
    block = F.when(weight.isNotNull(), F.col("block"))
    position = slot * block_size + F.col("rank") % block_size
    on_target = F.coalesce(slot < F.lit(first_unfilled_slot), F.lit(False))
    schedule_cols = (
        weight / period,
        block,
        *_scheduling_window(block, weight, period),
        slot,
        position,
        on_target,
    )
    return _assign_rows_to_blocks(keyed_docs, slots, block_size).select(
        "row.*",
        *(column.alias(name) for column, name in zip(schedule_cols, _SCHEDULE_COLUMNS)),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Return the longest training order that matches the weights without repeating documents.

    The result is sorted by position and ends at the first slot that cannot be filled, so it is
    empty or nearly empty if a weighted source has no documents.
    """
    scheduled = schedule_sources(docs, weights, block_size, seed, size)
    return scheduled.filter("on_target").drop("on_target").orderBy("position")
