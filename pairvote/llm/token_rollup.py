"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so a change to the corpus is a signed row: an insert adds its tokens, a
delete subtracts them, and a revised count subtracts the old one and adds the new one. Each
batch of changes is summed once and stored with its id; totals add up the committed batches.
Nothing is counted again, and a batch that is delivered twice counts once.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pairvote.llm.tables import text_or_empty
from pairvote.llm.tokens import encoder, read_tokenizer, tokenizer_file

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer: str | None = None, version: str = "byte_bpe_50k") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens): the tokens of every whole text; a null text has none."""
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer or tokenizer_file()))
    schema = T.StructType([docs.schema[name] for name in ("doc_id", "source", "lang")] + [T.StructField("tokens", T.LongType())])

    def run(batches):
        encode = encoder(content.value)
        for batch in batches:
            counts = pa.array([len(encode(text.as_py())) for text in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts], names=schema.names)

    counted = docs.select("doc_id", "source", "lang", text_or_empty().alias("text")).mapInArrow(run, schema)
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents with these counts."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents with these counts away."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes for documents whose count, source, language or tokenizer version is now another."""
    return deleted(old).unionByName(inserted(new))


def is_committed(spark: SparkSession, store: str, batch: str) -> bool:
    return any(row.batch == batch for row in _commits(spark, store).where(F.col("batch") == batch).take(1))


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """The valid attempt of each committed batch: the first by name, if two were committed at once."""
    return spark.read.schema("batch string, attempt string").parquet(f"{store}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))


def create_store(spark: SparkSession, store: str) -> None:
    """Make an empty store in a new folder; fails if there is one."""
    spark.createDataFrame([], "batch string, attempt string").write.parquet(f"{store}/commits")
    spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string").write.parquet(f"{store}/changes")


def commit(store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes (source, lang, tokenizer, documents, tokens) to the store, once.

    Returns False, and changes nothing, if the batch was committed before. The sums are
    written first and count only once their attempt is listed among the commits, so a job that
    stops half-way leaves the totals as they were and can simply run again.
    """
    spark = changes.sparkSession
    if is_committed(spark, store, batch):
        return False
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.select("*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{store}/changes")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after all committed batches.

    Null sources and languages are keys like others. Keys without documents left are not listed.
    """
    changes = spark.read.parquet(f"{store}/changes").join(_commits(spark, store), ["batch", "attempt"], "left_semi")
    summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 or tokens <> 0")
