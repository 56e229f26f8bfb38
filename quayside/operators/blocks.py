"""Reassemble lines and characters from files split into blocks at arbitrary byte offsets.

Data between a block's first and last boundary is already complete and is never shuffled. Only the
leading and trailing fragments are shuffled, then merged with adjacent fragments hierarchically:
first within runs of 2048 block numbers, then within runs of 2048 such runs, and so on. No task has
to hold a whole file, whatever its size. Only the text between two adjacent boundaries must fit in
one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import decode_utf8, split_lines, utf16_length
from quayside.layouts import PERSON_LINES, DelimitedLayout
from quayside.operators.delimited import flag_bad_lines
from quayside.operators.running_totals import with_running_total
from quayside.workspace import checkpoint

RUN_BITS = 11

_SEGMENT_KEY = ["file_path", "block_no", "position"]

# Maps each byte to one character, so regexes can be applied to binary data.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"

# Zero-width byte patterns. A trailing CR is not yet a boundary, since an LF may follow.
LINE_BOUNDARY = r"(?<=\n)|(?<=\r)(?=[^\n])"
CHARACTER_BOUNDARY = r"(?=[^\x80-\xBF])|(?<=[\x80-\xBF]{3})"


def count_merge_levels(
    blocks: DataFrame, run_bits: int, index_col: str = "block_no"
) -> int:
    """Return the number of merge levels needed for one run of blocks to span any file."""
    min_index, max_index = blocks.agg(F.min(index_col), F.max(index_col)).first()
    span = 0 if min_index is None else max_index - min_index
    return max(1, math.ceil(span.bit_length() / run_bits))


def _is_complete_segment() -> Column:
    return F.col("opens") & F.col("closes")


def _split_fragments(fragments: DataFrame, boundary: str, spacing: int) -> DataFrame:
    """Split each fragment at its first and last boundary into a head, complete middle and tail.

    `opens` and `closes` flag whether a fragment is known to start and end at a boundary.
    `position` orders fragments that start in the same block; `spacing` leaves gaps between
    positions for splits at later levels.
    """
    data = F.col("data")
    first = F.col("first")
    last = F.col("last")

    def build_part(
        index: int, start: Column, end: Column, opens: Column, closes: Column
    ) -> Column:
        return F.struct(
            (F.col("position") + index * spacing).alias("position"),
            F.substring(data, start + 1, end - start).alias("data"),
            opens.alias("opens"),
            closes.alias("closes"),
        )

    start = F.lit(0)
    end = F.length(data)
    at_boundary = F.lit(True)
    unsplit = F.array(build_part(0, start, end, F.col("opens"), F.col("closes")))
    split_parts = F.array(
        build_part(0, start, first, F.col("opens"), at_boundary),
        build_part(1, first, last, at_boundary, at_boundary),
        build_part(2, last, end, at_boundary, F.col("closes")),
    )
    boundary_offsets = {
        "first": F.regexp_instr("bytewise", F.lit(boundary)) - 1,
        "last": F.length(F.regexp_extract("bytewise", rf"(?s)\A.*(?:{boundary})", 0)),
    }
    return (
        fragments.withColumn("bytewise", F.decode(data, _SINGLE_BYTE_ENCODING))
        .withColumns(boundary_offsets)
        .select(
            "file_path",
            "block_no",
            F.inline(
                F.when(_is_complete_segment() | (first < 0), unsplit).otherwise(
                    split_parts
                )
            ),
        )
    )


def _merge_fragments(fragments: DataFrame, merge_group: Column) -> DataFrame:
    """Concatenate each fragment with its continuations, within each file and merge group."""
    window = Window.partitionBy("file_path", "run").orderBy("block_no", "position")
    return (
        fragments.withColumn("run", merge_group)
        .withColumn("seam", F.count_if("opens").over(window))
        .groupBy("file_path", "run", "seam")
        .agg(
            F.min(F.struct("block_no", "position")).alias("start"),
            F.expr("listagg(data) WITHIN GROUP (ORDER BY block_no, position)").alias(
                "data"
            ),
            F.bool_or("opens").alias("opens"),
            F.bool_or("closes").alias("closes"),
        )
        .select(
            "file_path", "start.block_no", "start.position", "data", "opens", "closes"
        )
    )


def _realign_blocks(
    blocks: DataFrame, boundary: str, levels: int, run_bits: int
) -> DataFrame:
    """Realign blocks into decoded segments delimited by `boundary` or the file's start or end.

    `block_no` and `position` order a file's segments. Only the first has `at_file_start` set.
    """
    fragments = blocks.select(
        "file_path",
        "block_no",
        F.lit(0).cast("long").alias("position"),
        F.col("raw_bytes").alias("data"),
        F.lit(False).alias("opens"),
        F.lit(False).alias("closes"),
    )
    segments = []
    for level in range(1, levels + 1):
        parts = _split_fragments(fragments, boundary, spacing=3 ** (levels - level))
        segments.append(parts.filter(_is_complete_segment()))
        merge_group = (
            F.shiftright("block_no", level * run_bits) if level < levels else F.lit(0)
        )
        fragments = _merge_fragments(parts.filter(~_is_complete_segment()), merge_group)
    return reduce(DataFrame.unionByName, segments, fragments).select(
        "file_path",
        "block_no",
        "position",
        (~F.col("opens")).alias("at_file_start"),
        decode_utf8(F.col("data")).alias("text"),
        F.octet_length("data").alias("n_bytes"),
    )


def _segment_lines() -> Column:
    return split_lines(F.col("text"), at_file_start=F.col("at_file_start"))


def to_lines(blocks: DataFrame, *, run_bits: int = RUN_BITS) -> DataFrame:
    """Return the `line_text` of every line, exactly as if each file had been read whole."""
    segments = _realign_blocks(
        blocks, LINE_BOUNDARY, count_merge_levels(blocks, run_bits), run_bits
    )
    return segments.select("file_path", F.explode(_segment_lines()).alias("line_text"))


def _explode_segment_lines(blocks: DataFrame, levels: int, run_bits: int) -> DataFrame:
    """Explode segments into lines, each with its 0-based index `nth` and the segment's `n_lines`."""
    segments = _realign_blocks(blocks, LINE_BOUNDARY, levels, run_bits)
    line_arrays = segments.select(*_SEGMENT_KEY, _segment_lines().alias("lines"))
    # With a non-outer explode, Spark would split each segment again to filter out empty arrays.
    lines = line_arrays.withColumn("n_lines", F.size("lines")).select(
        *_SEGMENT_KEY, "n_lines", F.posexplode_outer("lines").alias("nth", "line_text")
    )
    return lines.filter(F.col("nth").isNotNull())


def _assign_line_numbers(
    lines: DataFrame, segment_sizes: DataFrame, levels: int, run_bits: int
) -> DataFrame:
    """Assign `line_no` to any subset of lines, given the `n_lines` of every segment."""
    segment_offsets = with_running_total(
        segment_sizes,
        "file_path",
        _SEGMENT_KEY[1:],
        "n_lines",
        levels=levels,
        range_bits=run_bits,
    )
    line_no = F.col("preceding") + F.col("nth") + 1
    return lines.join(segment_offsets, _SEGMENT_KEY).select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def _segment_sizes(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("nth") == 0).select(*_SEGMENT_KEY, "n_lines")


def to_numbered_lines(blocks: DataFrame, *, run_bits: int = RUN_BITS) -> DataFrame:
    """Like `to_lines`, but include each line's 1-based `line_no` within its file."""
    levels = count_merge_levels(blocks, run_bits)
    lines = _explode_segment_lines(blocks, levels, run_bits)
    return _assign_line_numbers(
        lines, checkpoint(_segment_sizes(lines)), levels, run_bits
    )


def locate_bad_lines(
    blocks: DataFrame,
    layout: DelimitedLayout = PERSON_LINES,
    *,
    run_bits: int = RUN_BITS,
) -> DataFrame:
    """Return the `file_path`, `line_no` and `line_text` of every line that fails to parse.

    Only those lines and one row per segment are checkpointed to compute the line numbers.
    """
    levels = count_merge_levels(blocks, run_bits)
    is_bad = F.col("is_bad")
    lines = flag_bad_lines(_explode_segment_lines(blocks, levels, run_bits), layout)
    bad_or_first_lines = checkpoint(lines.filter(is_bad | (F.col("nth") == 0)))
    return _assign_line_numbers(
        bad_or_first_lines.filter(is_bad),
        _segment_sizes(bad_or_first_lines),
        levels,
        run_bits,
    )


def measure_files(blocks: DataFrame, *, run_bits: int = RUN_BITS) -> DataFrame:
    """Compute each file's length in bytes and in UTF-16 code units."""
    segments = _realign_blocks(
        blocks, CHARACTER_BOUNDARY, count_merge_levels(blocks, run_bits), run_bits
    )
    return segments.groupBy("file_path").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(utf16_length(F.col("text"))).alias("n_chars"),
    )
