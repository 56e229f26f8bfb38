"""Detection and removal of training documents that overlap with a benchmark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.phrase_index import build_index, find_passages, indexed_documents
from quayside.operators.partitioning import broadcast_if_small
from quayside.workspace import scratch_tables, materialize

_ROW_KEY = ["shard", "slot"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching passages cover at least `min_percent` of its words.

    `window_words` and `slop` define what counts as a match. See `phrase_index.find_passages`.
    """

    window_words: int = 13
    slop: int = 0
    min_percent: int = 5


def measure_contamination_from_index(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Like `measure_contamination`, but use a prebuilt index that is reusable across benchmarks."""
    passages = find_passages(index, benchmark, rule.window_words, rule.slop)
    doc_window = Window.partitionBy(_ROW_KEY).orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = F.greatest(
        F.col("end_word") - F.greatest("first_word", prev_max_end), F.lit(0)
    )
    hits = (
        passages.withColumn("n_new", n_new)
        .groupBy(_ROW_KEY)
        .agg(F.sum("n_new").alias("n_hit"), F.collect_set("item_id").alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))
    return (
        indexed_documents(index)
        .join(hits, _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            is_contaminated.alias("contaminated"),
        )
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each row.

    `n_hit` is the number of words in passages that match the benchmark's `text`, counting overlaps
    once. `item_ids` lists the matched items, sorted as strings. Items with a null `item_id` count
    towards `n_hit` but are not listed.

    Null or empty text has no words and is not contaminated. Long text is not truncated. Each row is
    measured independently, including duplicates and rows with a null `doc_id`. An empty benchmark
    flags no rows. Empty input returns an empty DataFrame.
    """
    with scratch_tables(docs.sparkSession) as persist:
        return materialize(
            measure_contamination_from_index(
                persist(build_index(docs)), benchmark, rule
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns.

    Rows that share a `doc_id` are all dropped if any is contaminated. Rows with a null `doc_id` are
    evaluated on their own text.
    """
    join_key = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    metrics = measure_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, rule
    )
    flagged_ids = broadcast_if_small(
        materialize(metrics.filter("contaminated").select("doc_id").distinct())
    )
    return docs.join(flagged_ids, join_key == flagged_ids["doc_id"], "left_anti")
