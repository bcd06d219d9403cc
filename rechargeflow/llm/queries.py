"""Each operator applied to its whole table of a data folder.

Every function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import table_path
from rechargeflow.llm import bpe
from rechargeflow.llm.embeddings import near_duplicate_vectors
from rechargeflow.llm.language import fit_languages, identify
from rechargeflow.llm.lines import remove_repeated_passages
from rechargeflow.llm.mixing import mix_sources
from rechargeflow.llm.neighbours import nearest_by_product
from rechargeflow.llm.phrases import collocations
from rechargeflow.llm.shards import deal_rows
from rechargeflow.llm.simhash import near_duplicates
from rechargeflow.llm.toxicity import fit_toxicity, score_toxicity
from rechargeflow.llm.url_rules import judge_urls

#: Host, path prefix and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TOXIC_FROM = 0.7
SHARDS = 24
SHUFFLE_SEED = 20_240
#: No source is read more than this many times as often as another.
MOST_REPEATS = 1.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(id_col: str, folds: int) -> Column:
    """A fixed split of rows by the checksum of their id's text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with one label and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; one fold of labels is never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels"), fold("doc_id", 3) != 1)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return remove_repeated_passages(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark)
    coded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    coded = coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return bpe.decode(coded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = deal_rows(docs, [F.col("doc_id"), F.col("size"), F.col("text_crc32")], SHARDS, SHUFFLE_SEED)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents one pass over the mixed sources reads, and when."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, most_repeats=MOST_REPEATS).select("doc_id", "source", "epoch", "block")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one fold is never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = fit_languages(docs, fold("doc_id", 4) != 2)
    found = identify(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most remarkably."""
    return collocations(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_by_product(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
