"""Reader for the corpus tables, each stored as `<name>.parquet`.

* `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`;
* `labels`: `doc_id` and `quality` (0 or 1) for a subset of the documents;
* `benchmark`: `item_id` and `text` of test items that must be excluded from training;
* `pages`: `page_id`, `url`, `html`;
* `conversations`: `conv_id`, `turn`, `role`, `text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import storage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir` with its stored schema."""
    return spark.read.parquet(
        storage.literal(storage.join(data_dir, f"{name}.parquet"))
    )
