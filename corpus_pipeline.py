"""From raw documents to training sequences: quality rules, one of each group of copies, no benchmark passages, no secrets, packed.

``STAGES`` lists the stages in order.  Each is a function of (spark, docs,
data_dir) that gets what the one before has kept; ``run`` writes and rereads the
documents between stages, so that a stage reads a finished table and lost work is
repeated from there.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.llm import decontamination, near_duplicates, packing, quality, secrets
from orderscrub.llm.tables import read_table, saved
from orderscrub.llm.vocabulary import tokenizer_definition


#: Column with a key of each row; doc_id may be null or repeated.
_KEY = "_row_key"

#: Column with all columns of a row.
_ROW = "_row"

#: Most keys that are sent to every executor: 16 MB of numbers.
_BROADCAST_KEYS = 2_000_000


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as a finished table in which every row has a key of its own."""
    path = f"{config.run_folder(spark, 'keys')}/documents"
    docs.withColumn(_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Each row travels through the rules as a whole, so texts are never joined.
    """
    whole = docs.withColumn(_ROW, F.struct(*docs.columns))
    return quality.judge(whole, read_table(spark, data_dir, "labels")).where("kept").select(f"{_ROW}.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of exact and near copies the document with the smallest id; one without an id only if all are."""
    keyed = _with_keys(spark, docs)
    groups = near_duplicates.find_near_duplicates(keyed.select(F.col(_KEY).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(_KEY), "component_id").join(keyed.select(_KEY, "doc_id"), _KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _KEY))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{_KEY}")
    copies = saved(members.select(_KEY).join(kept, _KEY, "left_anti"))
    if copies.count() <= _BROADCAST_KEYS:  # else texts are shuffled to their keys
        copies = F.broadcast(copies)
    return keyed.join(copies, _KEY, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark; n_chars follows."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; tables between stages go to the shared work folder."""
    docs, folder = read_table(spark, data_dir, "documents"), config.run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
