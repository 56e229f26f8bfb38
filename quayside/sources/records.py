"""Read XML files of any size from any `Source`, with consistent parsing rules."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import parent_folder
from quayside.layouts import XmlLayout
from quayside.operators import xml, xml_blocks
from quayside.operators.arrow_batches import flat_map_rows
from quayside.operators.compression import (
    READ_ERRORS,
    Compression,
    flat_map_files,
    open_raw_bytes,
    iter_decompressed_chunks,
)
from quayside.operators.rejects import UNREADABLE
from quayside.sources.fetch import (
    BLOCK_BYTES,
    repartition_files,
    fetch_blocks,
    split_listing_by_size,
)
from quayside.sources.files import (
    Source,
    find_files,
    is_listing,
    needs_read_or_decompression,
    read_blocks,
    read_documents,
)
from quayside.sources.stores import ArrowStores

log = logging.getLogger(__name__)


def _parse_file(
    open_file: Callable[[str], BinaryIO], layout: XmlLayout, path: str, codec: str
) -> Iterator[tuple]:
    def iter_chunks() -> Iterator[bytes]:
        with open_file(path) as stream:
            yield from iter_decompressed_chunks(stream, codec)

    results = xml.read_stream(iter_chunks, layout)
    try:
        first_result = next(results)
    except READ_ERRORS as error:
        log.warning("Cannot read %s: %s", path, error)
        first_result = UNREADABLE, None
    yield *first_result, False
    yield from ((*result, True) for result in results)


def _parse_in_memory_file(
    layout: XmlLayout, path: str, codec: str, raw: bytes | None
) -> Iterator[tuple]:
    return _parse_file(lambda _: open_raw_bytes(raw), layout, path, codec)


def _parse_listed_files(
    listing: DataFrame, layout: XmlLayout, compression: Compression, block_bytes: int
) -> DataFrame:
    small_files, large_files = split_listing_by_size(listing, block_bytes)
    parsed = flat_map_rows(
        repartition_files(small_files, compression),
        partial(_parse_file, ArrowStores.of(listing.sparkSession).open, layout),
        given=["file_path", "codec"],
        adding=xml.multipart_result_schema(layout),
        dropping=["size_bytes", "codec"],
    )
    if large_files is None:
        return parsed
    blocks = fetch_blocks(large_files, compression, block_bytes, check_first=False)
    return parsed.unionByName(
        xml_blocks.parse_files(blocks, layout, large_files.drop("size_bytes"))
    )


def read_parsed(
    spark: SparkSession,
    source: Source,
    layout: XmlLayout,
    compression: Compression = "auto",
    *,
    carrying: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse XML files into `file_path` and `problem` or `records`, like `xml.parse_documents`.

    A large file is parsed in parallel and produces multiple rows, all but one marked `continued`.
    `carrying` selects the metadata columns to pass through (`folder`, `modified_at`). In a
    DataFrame of blocks, a row with a null `block_no` is treated as a whole file.
    """
    files = find_files(spark, source)
    if "folder" not in files.columns:
        files = files.withColumn("folder", parent_folder(F.col("file_path")))
    metadata_columns = ["file_path", *carrying]
    if is_listing(files):
        return _parse_listed_files(
            files.select(*metadata_columns, "size_bytes"),
            layout,
            compression,
            block_bytes,
        )
    if "block_no" not in files.columns:
        if needs_read_or_decompression(files, compression):
            raw_files = files.select(*metadata_columns, "raw_bytes")
            parse = partial(_parse_in_memory_file, layout)
            return flat_map_files(
                raw_files, compression, parse, xml.multipart_result_schema(layout)
            ).drop("codec")
        documents = read_documents(spark, files, compression).select(
            *metadata_columns, "raw_text"
        )
        return xml.parse_documents(documents, layout).withColumn(
            xml.CONTINUED, F.lit(False)
        )
    whole_files = files.filter(F.isnull("block_no"))
    blocks = files.filter(F.isnotnull("block_no"))
    parsed = read_parsed(
        spark, whole_files.drop("block_no"), layout, "none", carrying=carrying
    )
    file_metadata = blocks.select(*metadata_columns) if carrying else None
    return parsed.unionByName(xml_blocks.parse_files(blocks, layout, file_metadata))


def read_records(
    spark: SparkSession,
    source: Source,
    layout: XmlLayout,
    compression: Compression = "auto",
    *,
    split: bool = False,
) -> DataFrame:
    """Parse XML files of any size into records. An invalid file produces one rejected row.

    With `split`, validation is per record instead of per file, so valid records can be recovered
    from a corrupt export; see `xml_blocks.parse_pieces`.
    """
    if split:
        parsed = xml_blocks.parse_pieces(
            read_blocks(spark, source, compression), layout
        )
    else:
        parsed = read_parsed(spark, source, layout, compression)
    return xml.explode_records(parsed, layout)
