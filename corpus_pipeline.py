"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
every result as Parquet and hands it to the next stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy, table_path
from rechargeflow.llm import bpe
from rechargeflow.llm.columns import unused_names
from rechargeflow.llm.lines import remove_repeated_passages
from rechargeflow.llm.mixing import mix_sources
from rechargeflow.llm.queries import MOST_REPEATS, TOXIC_FROM
from rechargeflow.llm.simhash import near_duplicates
from rechargeflow.llm.toxicity import fit_toxicity, score_toxicity


#: A document that keeps less than this part of its characters is a copy of what was removed.
OWN_SHARE = 0.2


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; a null text stays."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_toxicity(docs, labels)
    # The score takes the place of a copy of the text, and no column of the documents is lost.
    texts, ours = unused_names(docs, "_text", "_score")
    copied = docs.withColumnRenamed("score", ours) if "score" in docs.columns else docs
    scored = score_toxicity(copied.withColumn(texts, F.col("text")), model, text_col="text")
    kept = scored.where(F.col("score") < TOXIC_FROM).drop("score")
    return kept.withColumnsRenamed({texts: "text", ours: "score"}).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those that held little else go.

    A near copy loses all but its changed words. What is left of it is no text of its own, so
    the document goes. ``n_chars`` follows the text where something was removed.
    """
    (before,) = unused_names(docs, "_before")
    cleaned = remove_repeated_passages(docs.withColumn(before, F.length("text")))
    changed = F.col("words_removed") > 0
    left = cleaned.where(~changed | (F.length(F.trim("text")) >= OWN_SHARE * F.col(before)))
    return left.withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    ).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Where rows share that id, equal texts are one document. Rows without an id
    stay if no row with an id is their near copy.
    """
    key, rows = unused_names(docs, "_id", "_rows")
    found = near_duplicates(docs, shingle_words=4, max_bits=4)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = stored_copy(first.groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias(rows)), "first-copies")
    same = F.col("doc_id").eqNullSafe(F.col(key))
    kept = docs.join(first.where(F.col(rows) == 1), same, "left_semi")
    several = first.where(F.col(rows) > 1)
    if several.isEmpty():
        return kept
    return kept.unionByName(docs.join(several, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources reads them."""
    return mix_sources(docs, most_repeats=MOST_REPEATS).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, packed as little-endian unsigned 32-bit integers, and their number."""
    coded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.read_ranks(spark))
    return coded.withColumn("n_tokens", F.expr("cast(octet_length(token_ids) / 4 as bigint)"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_passages),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
