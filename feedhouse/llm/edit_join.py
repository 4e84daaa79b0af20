"""Finding all pairs of lines within a few edits of each other, with built-in functions only.

``k`` edits cannot touch all of ``k + 1`` disjoint segments, so of two similar lines the longer
holds one of the shorter one's segments unchanged, and nearly in the same place. Segments are
indexed by their size and number, and each line probes only the few substrings that could be one.
Lengths and edits count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    call_function,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    left,
    lit,
    octet_length,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from feedhouse.llm.documents import let
from feedhouse.operators.joins import join_summary
from feedhouse.storage import Staging

# Comparing a line's sketch with this many others costs about as much as cutting the line again.
MAX_BUCKET_SIZE = 1024
MAX_EDITS = 30

# Makes an array element from a segment's number, its start from 0 and its size.
SegmentBuilder = Callable[[int, Column, Column], Column]


def find_similar_lines(
    staging: Staging, lines: DataFrame, max_edits: int, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """All pairs of distinct ``lines`` (``line_id``, ``line``) within ``max_edits`` of each other.

    Returns the ``earlier`` and the ``later`` id and their distance in ``edits``. The result reads
    tables of ``staging``. ``crowd`` changes how the work is done, never the pairs.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"a band of 64 bits holds 0 to {MAX_EDITS} edits")
    lines = staging.keep(
        lines.select(
            "line_id",
            "line",
            F.length("line").alias("length"),
            _sketch(col("line")).alias("sketch"),
        )
    )
    entries = staging.keep(_bucket_entries(staging, lines, max_edits, crowd))
    probes = entries.where("probing").alias("p")
    index = entries.where("NOT probing").alias("i")
    possible = expr(f"""
        p.bucket = i.bucket AND bit_count(p.sketch ^ i.sketch) <= {4 * max_edits}
        AND (p.length - i.length BETWEEN 1 AND {max_edits}
             OR p.length = i.length AND p.line_id > i.line_id)
    """)
    candidates = probes.join(index, possible).selectExpr(
        "least(p.line_id, i.line_id) AS earlier",
        "greatest(p.line_id, i.line_id) AS later",
    )
    with_texts = (
        candidates.distinct()
        .join(lines.selectExpr("line_id AS earlier", "line AS a"), "earlier")
        .join(lines.selectExpr("line_id AS later", "line AS b"), "later")
    )
    # As a generator, the distance is computed once. In a filter it would be computed twice.
    edits = F.filter(
        array(banded_distance("a", "b", max_edits)), lambda d: d <= max_edits
    )
    return _trim_common_affixes(with_texts).select(
        "earlier", "later", explode(edits).alias("edits")
    )


def with_probe_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add to each ``line`` and ``length`` a few ``keys``. Lines within ``max_edits`` share one.

    Finding a code point takes a walk through the line. So a key covers as many bytes as its segment
    has code points, which lie within the segment and can mostly be found without that walk.
    """
    line = col("line")
    length = col("length")
    n_bytes = octet_length("line")

    def key(number: int, start: Column, size: Column) -> Column:
        if number == max_edits:
            offset = n_bytes - size
        else:
            offset = when(n_bytes == length, start).otherwise(
                octet_length(left(line, start))
            )
        return xxhash64(
            lit(number), size, substr(line.cast("binary"), offset + 1, size)
        )

    sized = _with_segment_sizes(lines, length, max_edits)
    return sized.select(*lines.columns, _probes(length, max_edits, key).alias("keys"))


def banded_distance(a: str, b: str, band: int) -> Column:
    """The edit distance of two named columns if it is at most ``band``, else some larger number.

    This is Myers' bit-vector algorithm on a diagonal band, after Hyyrö (2003). Bit ``i`` stands
    for the diagonal ``i - band``. ``up`` and ``down`` mark where the table's column rises and
    falls, ``level`` where a diagonal stays the same. ``edits`` follows the last cell's diagonal.
    """
    everything = 2 ** (2 * band + 1) - 1
    above_table = 2**band - 1
    matches = " | ".join(
        f"if(get(s.a, j + {bit - band}) = c, {2**bit}L, 0L)"
        for bit in range(2 * band + 1)
    )
    level = f"((((same & v.up) + v.up) ^ v.up) | same | v.down) & {everything}L"
    gains = "(v.down | ~(level | v.up))"
    step = f"""transform(array({level}), level -> named_struct(
        'up', ((level & v.up) | ~(shiftright(level, 1) | {gains})) & {everything}L,
        'down', shiftright(level, 1) & {gains},
        'edits', v.edits + 1 - getbit(level, {band} + s.longer_by)))[0]"""
    start = f"""named_struct(
        'up', {everything - above_table}L, 'down', {above_table}L, 'edits', abs(s.longer_by))"""
    strings = f"""named_struct(
        'a', split({a}, ''), 'b', slice(split({b}, ''), 1, length({b})),
        'longer_by', length({a}) - length({b}))"""
    return expr(
        f"""transform(array({strings}), s -> if(abs(s.longer_by) > {band}, {band + 1},
        aggregate(transform(s.b, (c, j) -> {matches}), {start}, (v, same) -> {step}).edits))[0]"""
    )


def _trim_common_affixes(pairs: DataFrame) -> DataFrame:
    """Trim what ``a`` and ``b`` both begin and end with, which leaves their distance alone."""

    def shared(end: str) -> Column:
        """The length of the common ``left`` or ``right`` end, by bisection."""
        most = "least(length(a), length(b))"
        more = "n + shiftleft(1, bit)"
        return expr(f"""aggregate(sequence(int(log2({most} + 1)), 0, -1), 0, (n, bit) ->
            if({more} <= {most} AND {end}(a, {more}) = {end}(b, {more}), {more}, n))""")

    return (
        pairs.withColumn("head", shared("left"))
        .withColumns({side: expr(f"substr({side}, head + 1)") for side in "ab"})
        .withColumn("tail", shared("right"))
        .withColumns(
            {side: expr(f"left({side}, length({side}) - tail)") for side in "ab"}
        )
    )


def _sketch(line: Column) -> Column:
    """The parities of 64 classes of character pairs. One edit flips at most four of them."""

    def classes(chars: Column) -> Column:
        return transform(chars, lambda char, i: F.hash(char, get(chars, i + 1)))

    return aggregate(
        let(split(line, ""), classes),
        lit(0).cast("long"),
        lambda bits, pair: bits.bitwiseXOR(
            call_function("shiftleft", expr("1L"), pair)
        ),
    )


def _bucket_entries(
    staging: Staging, lines: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Index and probe entries in buckets that have at most ``crowd`` of one kind or the other.

    Lines from one template crowd the bucket of the segment that they share. If two of them are
    similar, so is what remains without that segment. Those remains are cut into segments in turn,
    until their buckets are small or fewer characters than segments are left.
    """
    carried = ["line_id", "length", "sketch", "probing"]
    pending = lines.selectExpr("*", "explode(array(false, true)) AS probing")
    pending = pending.selectExpr(
        *carried, "0L AS bucket", "line AS rest", "length AS rest_length"
    )
    length = col("rest_length")
    indexed = _segments(length, col("own_size"), max_edits, _make_bucket_entry)
    segments = when(
        col("probing"), _probes(length, max_edits, _make_bucket_entry)
    ).otherwise(indexed)
    settled = []
    while True:
        sized = _with_segment_sizes(pending, length, max_edits)
        entries = sized.select(*carried, "rest", inline(segments))
        sides = (
            entries.where("size > 0")
            .groupBy("bucket")
            .agg(expr("least(count_if(probing), count_if(NOT probing)) AS fewest"))
        )
        crowded = staging.keep(sides.where(col("fewest") > crowd).select("bucket"))
        narrow = entries.select("bucket", *carried)
        if crowded.isEmpty():
            return reduce(DataFrame.union, settled, narrow)
        settled.append(narrow.join(crowded, "bucket", "left_anti"))
        without_segment = "overlay(rest, '', start + 1, size) AS rest"
        remains = entries.selectExpr("bucket", *carried, without_segment)
        remains = staging.keep(remains.join(crowded, "bucket", "left_semi"))
        pending = staging.keep(_without_shared_ends(remains, carried).distinct())


def _without_shared_ends(remains: DataFrame, carried: list[str]) -> DataFrame:
    """Trim what all remains in a bucket begin and end with, which leaves their distances alone."""

    def shared_start(text: Column) -> Column:
        lowest, highest = F.min(text), F.max(text)
        alike = zip_with(
            split(lowest, ""), split(highest, ""), lambda a, b: a.eqNullSafe(b)
        )
        return F.least(
            array_position(array_append(alike, False), False) - 1, F.length(lowest)
        )

    head = shared_start(col("rest"))
    tail = F.least(shared_start(reverse("rest")), F.min(F.length("rest")) - head)
    ends = remains.groupBy("bucket").agg(
        head.cast("int").alias("head"), tail.cast("int").alias("tail")
    )
    return join_summary(remains, ends, ["bucket"]).selectExpr(
        *carried,
        "bucket",
        "substr(rest, head + 1, length(rest) - head - tail) AS rest",
        "length(rest) - head - tail AS rest_length",
    )


def _with_segment_sizes(rows: DataFrame, length: Column, max_edits: int) -> DataFrame:
    """Add the segments' ``own_size``, and the ``least_size`` in a text ``max_edits`` shorter.

    Long segments are rounded down, so that texts of nearly one length probe a single index.
    """
    sizes = [
        floor(greatest(length - n, lit(0)) / (max_edits + 1)) for n in (0, max_edits)
    ]
    own, least = (
        when(size < 16, size).otherwise(size - size % 4).cast("int") for size in sizes
    )
    return rows.withColumns({"own_size": own, "least_size": least})


def _make_bucket_entry(number: int, start: Column, size: Column) -> Column:
    key = xxhash64("bucket", lit(number), size, substr(col("rest"), start + 1, size))
    return struct(key.alias("bucket"), start.alias("start"), size.alias("size"))


def _probes(length: Column, max_edits: int, describe: SegmentBuilder) -> Column:
    """Where the segments of a text that is as long, or up to ``max_edits`` shorter, could lie."""
    sizes = col("own_size"), col("least_size")
    own, least = (
        _segments(length, size, max_edits, describe, shifted=True) for size in sizes
    )
    return concat(own, when(sizes[0] != sizes[1], least).otherwise(array()))


def _segments(
    length: Column,
    size: Column,
    max_edits: int,
    describe: SegmentBuilder,
    shifted: bool = False,
) -> Column:
    """An array of a text's segments, each placed from the nearer end.

    Some unchanged segment has no more edits on either side than it has segments there. So it has
    moved by no more than its number, counted from that end.
    """
    segments = []
    for number in range(max_edits + 1):
        after = max_edits - number
        place = size * number if number <= after else length - size * (after + 1)
        slack = min(number, after) if shifted else 0
        for shift in range(-slack, slack + 1):
            start = (
                greatest(F.least(place + shift, length - size), lit(0))
                if shift
                else place
            )
            segments.append(describe(number, start, size))
    return array(*segments)
