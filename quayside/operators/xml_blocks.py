"""Parse XML files that are split into blocks at arbitrary byte offsets.

A block's interior, from its first record start tag to its last, is parsed within its partition.
Only the boundary fragments are shuffled. They are concatenated and parsed the same way in a tree
reduction: first in runs of 2048 consecutive block numbers, then in groups of those runs. Finally,
one task streams through each file's remaining fragments.
A task only needs enough memory for one block or a single child of the root.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quayside.layouts import PERSON_XML, XmlLayout
from quayside.operators import xml
from quayside.operators.arrow_batches import flat_map_rows, flat_map_sorted_groups
from quayside.operators.blocks import RUN_BITS, count_merge_levels
from quayside.operators.compression import RAW_BYTES_SCHEMA
from quayside.operators.partitioning import broadcast_if_small
from quayside.operators.rejects import UNREADABLE
from quayside.workspace import materialize

_FRAGMENT_SCHEMA = StructType(
    [StructField("position", IntegerType()), *RAW_BYTES_SCHEMA]
)
_HEAD, _SKIPPED, _TAIL = range(3)
_SORT_COLUMNS = ["block_no", "nth", "position"]

# Approximate size of each batch of boundary fragments concatenated within a run.
_FRAGMENT_BATCH_BYTES = 16 * 1024 * 1024

# Status of a file in which a skipped interior may not be directly under the root.
_ENTANGLED = "entangled"


def _find_interior(layout: XmlLayout, block: bytes) -> slice:
    """Return the slice from the first to the last record start tag; empty if fewer than two."""
    boundary = xml.record_boundary(layout)
    if first_match := re.search(boundary, block):
        return slice(first_match.start(), re.match(b"(?s).*" + boundary, block).end())
    return slice(0, 0)


def _flat_map_blocks(blocks: DataFrame, read, adding: StructType) -> DataFrame:
    return flat_map_rows(
        blocks, read, given=["raw_bytes"], adding=adding, dropping=["raw_bytes"]
    )


def _over_files(fragments: DataFrame, read, adding: StructType) -> DataFrame:
    input_cols = _FRAGMENT_SCHEMA.names
    return flat_map_sorted_groups(
        fragments,
        read,
        key="file_path",
        order=_SORT_COLUMNS,
        given=input_cols,
        adding=adding,
    )


def _batch_fragments(fragments: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for position, data in fragments:
        if n_bytes >= _FRAGMENT_BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
        batch.append((position, data))
        n_bytes += len(data or b"")
    yield batch


def _tree_reduce_fragments(
    fragments: DataFrame, reducer: Callable, result_schema: StructType, run_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Tree-reduce `fragments` and return the parse results and the remaining fragments.

    `reducer` returns the same pair for a list of adjacent fragments.
    """
    level_schema = StructType(
        [StructField("nth", LongType()), *_FRAGMENT_SCHEMA, *result_schema]
    )
    null_result = [None] * len(result_schema)

    def reduce_run(run_fragments: Iterable[tuple]) -> Iterator[tuple]:
        counter = count()
        for batch in _batch_fragments(run_fragments):
            is_readable = all(data is not None for _, data in batch)
            results, remaining = reducer(batch) if is_readable else ([], batch)
            yield from ((None, None, None, *result) for result in results)
            yield from (
                (next(counter), *fragment, *null_result) for fragment in remaining
            )

    run_key = F.struct(
        "file_path", F.shiftright("block_no", run_bits).alias("block_no")
    )
    parsed = []
    fragments = fragments.withColumn("nth", F.lit(0))
    while not parsed or count_merge_levels(fragments, run_bits) > 1:
        runs = fragments.withColumn("run", run_key)
        input_cols = _FRAGMENT_SCHEMA.names
        level = flat_map_sorted_groups(
            runs,
            reduce_run,
            key="run",
            order=_SORT_COLUMNS,
            given=input_cols,
            adding=level_schema,
        )
        level = materialize(level.select("run.*", *level_schema.names))
        parsed.append(
            level.filter(F.isnull("nth")).select("file_path", *result_schema.names)
        )
        fragments = level.filter(F.isnotnull("nth")).drop(*result_schema.names)
    return reduce(DataFrame.unionByName, parsed), fragments


def _fragments_outside_interior(
    interior: slice | None, block: bytes | None
) -> Iterator[tuple[int, bytes | None]]:
    """Yield a block's head, a skip marker and its tail, or the whole block if it has no interior."""
    if interior is None or interior.start == interior.stop:
        yield _HEAD, block
    else:
        yield from (
            (_HEAD, block[: interior.start]),
            (_SKIPPED, b""),
            (_TAIL, block[interior.stop :]),
        )


def _wrap_as_document(interior: bytes) -> bytes:
    return b"<middle>%b</middle>" % xml.sanitize_utf8(interior)


def _find_well_formed_interior(layout: XmlLayout, block: bytes | None) -> slice | None:
    """Return a block's interior if it is well-formed on its own and closes no earlier markup."""
    interior = _find_interior(layout, block or b"")
    if interior.start == interior.stop:
        return None
    data = block[interior]
    for opening, closing in (b"<!--", b"-->"), (b"<?", b"?>"):
        if closing in data.partition(opening)[0]:
            return None
    return interior if xml.root_if_well_formed([_wrap_as_document(data)]) else None


def _extract_skeleton(
    layout: XmlLayout, block: bytes | None
) -> Iterator[tuple[int, bytes | None]]:
    return _fragments_outside_interior(_find_well_formed_interior(layout, block), block)


def _reduce_skeleton(layout: XmlLayout, fragments: list[tuple]) -> tuple[list, list]:
    """Concatenate fragments and return the interior's records and the remaining fragments.

    The interior must be well-formed, with any previously skipped interiors in it at its top level.
    """
    placeholder_tag = f"skipped-{uuid.uuid4().hex}"
    marker = f"<{placeholder_tag}/>".encode()
    merged = b"".join(
        marker if position == _SKIPPED else data for position, data in fragments
    )
    if not (interior := _find_well_formed_interior(layout, merged)):
        return [], fragments
    records = []
    n_missing = merged[interior].count(marker)
    for child in chain.from_iterable(
        xml.RootChildrenParser().read([_wrap_as_document(merged[interior])])
    ):
        n_missing -= child.tag == placeholder_tag
        if child.tag == layout.record_tag:
            records.append(xml.field_texts(child))
    if n_missing:
        return [], fragments
    head, *tails = *merged[: interior.start].split(marker), *merged[
        interior.stop :
    ].split(marker)
    remaining = [
        fragment for tail in tails for fragment in ((_SKIPPED, b""), (_TAIL, tail))
    ]
    return [(None, records, True)], [(_HEAD, head), *remaining]


def _read_skeleton(layout: XmlLayout, fragments: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the records in a file's fragments, followed by a status row for the whole file.

    An empty placeholder element replaces each skipped interior. If all placeholders are found
    below the root, the file is valid exactly when this skeleton is. Only placeholders that are
    direct children of the root represent records.
    """
    placeholder_tag = f"skipped-{uuid.uuid4().hex}"
    parser, n_missing, n_nested, is_readable = xml.RootChildrenParser(), 0, 0, True

    def iter_chunks() -> Iterator[bytes]:
        nonlocal n_missing, is_readable
        for position, data in fragments:
            is_readable &= data is not None
            if is_readable and not parser.is_malformed:
                n_missing += position == _SKIPPED
                yield f"<{placeholder_tag}/>".encode() if position == _SKIPPED else data

    for children in parser.read(xml.sanitize_utf8_chunks(iter_chunks())):
        n_missing -= sum(child.tag == placeholder_tag for child in children)
        n_nested += sum(
            len(child.findall(f".//{placeholder_tag}")) for child in children
        )
        if records := [child for child in children if child.tag == layout.record_tag]:
            yield None, [*map(xml.field_texts, records)], True
    problem = xml.get_document_problem(parser.root_tag, layout.root_tag)
    if n_missing > (n_nested if problem else 0):
        problem = _ENTANGLED
    problem = problem if is_readable else UNREADABLE
    yield problem, None if problem else [], False


def _read_interior(layout: XmlLayout, block: bytes | None) -> Iterator[tuple]:
    if block is None:
        raise OSError("A file that was found sound can no longer be read")
    if interior := _find_well_formed_interior(layout, block):
        yield None, xml.extract_records(
            _wrap_as_document(block[interior]), layout.record_tag
        )[1], True


def parse_files(
    blocks: DataFrame,
    layout: XmlLayout = PERSON_XML,
    details: DataFrame | None = None,
    *,
    run_bits: int = RUN_BITS,
) -> DataFrame:
    """Parse blocks as `xml.parse_documents` parses whole files, with multiple rows per file.

    All but one of a file's rows are flagged `continued`. Columns from `details` are joined on
    `file_path`. A null block marks its file as unreadable.

    The first pass only validates each interior, and the second parses those of the valid files.
    In the rare case that an entire interior is inside a comment, or in a nested element of a valid
    file, nothing can be skipped and a single task streams through the whole file.
    """
    blocks = blocks.select("file_path", "block_no", "raw_bytes")
    result_schema = xml.multipart_result_schema(layout)
    read_skeleton = partial(_read_skeleton, layout)
    is_status_row = ~F.col(xml.CONTINUED)
    problem = F.col("problem")

    def filter_by_status(
        df: DataFrame, results: DataFrame, status: str | None
    ) -> DataFrame:
        paths = results.filter(is_status_row & problem.eqNullSafe(status)).select(
            "file_path"
        )
        return df.join(broadcast_if_small(materialize(paths)), "file_path", "left_semi")

    skeletons = _flat_map_blocks(
        blocks, partial(_extract_skeleton, layout), _FRAGMENT_SCHEMA
    )
    run_results, skeletons = _tree_reduce_fragments(
        skeletons, partial(_reduce_skeleton, layout), result_schema, run_bits
    )
    results = materialize(_over_files(skeletons, read_skeleton, result_schema))
    valid_blocks = filter_by_status(blocks.drop("block_no"), results, None)
    interior_results = _flat_map_blocks(
        valid_blocks, partial(_read_interior, layout), result_schema
    )
    parsed = interior_results.unionByName(
        filter_by_status(results.unionByName(run_results), results, None)
    )
    parsed = parsed.unionByName(results.filter(problem != _ENTANGLED))
    if not results.filter(problem == _ENTANGLED).isEmpty():
        whole_block_cols = {"nth": F.lit(0), "position": F.lit(_HEAD)}
        fallback_blocks = filter_by_status(blocks, results, _ENTANGLED).withColumns(
            whole_block_cols
        )
        results = materialize(
            _over_files(fallback_blocks, read_skeleton, result_schema)
        )
        parsed = parsed.unionByName(filter_by_status(results, results, None))
        parsed = parsed.unionByName(results.filter(problem.isNotNull()))
    if details is None or details.columns == ["file_path"]:
        return parsed
    details = materialize(details.dropDuplicates(["file_path"]))
    return parsed.join(broadcast_if_small(details), "file_path")


def _extract_boundary_fragments(
    layout: XmlLayout, block: bytes | None
) -> Iterator[tuple[int, bytes | None]]:
    return _fragments_outside_interior(_find_interior(layout, block or b""), block)


def _read_interior_pieces(layout: XmlLayout, block: bytes | None) -> Iterator[tuple]:
    return xml.read_pieces(
        [block[_find_interior(layout, block)]] if block else [], layout
    )


def _reduce_pieces(
    layout: XmlLayout, fragments: list[tuple]
) -> tuple[Iterator, Iterator]:
    merged = b"".join(data for _, data in fragments)
    return _read_interior_pieces(layout, merged), _extract_boundary_fragments(
        layout, merged
    )


def _read_boundary_pieces(
    layout: XmlLayout, fragments: Iterable[tuple]
) -> Iterator[tuple]:
    is_readable = True

    def check_readable(data: bytes | None) -> bool:
        nonlocal is_readable
        return (is_readable := data is not None)

    yield from xml.read_pieces(
        takewhile(check_readable, (data for _, data in fragments)), layout
    )
    if not is_readable:
        yield UNREADABLE, None, None


def parse_pieces(
    blocks: DataFrame, layout: XmlLayout = PERSON_XML, *, run_bits: int = RUN_BITS
) -> DataFrame:
    """Split XML files before each record and parse the pieces, as `xml.read_pieces` does.

    The root is not validated, and every record start tag begins a piece, even inside a comment.
    Malformed XML affects only the piece containing it, which gets a row with its `rejected_text`.
    """
    blocks = blocks.select("file_path", "block_no", "raw_bytes")
    result_schema = xml.parse_result_schema(layout).add("rejected_text", StringType())
    interior_results = _flat_map_blocks(
        blocks.drop("block_no"), partial(_read_interior_pieces, layout), result_schema
    )
    fragments = _flat_map_blocks(
        blocks, partial(_extract_boundary_fragments, layout), _FRAGMENT_SCHEMA
    )
    run_results, fragments = _tree_reduce_fragments(
        fragments, partial(_reduce_pieces, layout), result_schema, run_bits
    )
    boundary_results = _over_files(
        fragments, partial(_read_boundary_pieces, layout), result_schema
    )
    return interior_results.unionByName(run_results).unionByName(boundary_results)
