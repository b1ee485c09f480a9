"""Runnable corpus queries of (spark, folder), each over a whole table of the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pairvote.llm import exact_dedup, jaccard_join, language_id, licence_scan, packing, pair_index, secret_scan, source_mix, url_filter


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    A document is held out of learning when the CRC-32 of its id, as text, divides by 5.
    Columns: doc_id, held_out, lang_pred, score, phrase_letters. A null id is not held out
    and teaches nothing.
    """
    docs = _documents(spark, folder)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = language_id.learn(docs.where(fold != 0))
    found = language_id.identify(docs, known)
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "phrase_letters")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences, with a checksum of each piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    packed = packing.pack(_documents(spark, folder))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of texts, equal but for white space, that each document is in, and which one stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return exact_dedup.duplicate_groups(_documents(spark, folder)).drop("row")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, sources weighing 3, 1 and 2 in turn.

    Columns: doc_id, size, source_size, target (of the document's source), taken.
    """
    return source_mix.words_taken(*source_mix.mix(_documents(spark, folder))).select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules on host and path or else by its words.

    Columns: page_id, host, path, rule, verdict, strict_hits, soft_hits.
    """
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal numbers or other random keys.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (a digest of the spans of the
    known forms), spans (all spans as kind:start:end).
    """
    found = secret_scan.scan(_documents(spark, folder))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.written(F.col("known")), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: four-word shingles that overlap by 85 % of their union.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id of the group).
    """
    return jaccard_join.similar_groups(_documents(spark, folder), width=4, percent=85).drop("row", "group")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document's notices name.

    Columns: doc_id, licences, notices (line, family, probability, shared).
    """
    return licence_scan.find_licences(_documents(spark, folder))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level BPE tokens each document has, with digests of its token ids and of the text they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas), decoded_sha256.
    """
    decoded = pair_index.decode(pair_index.encode(_documents(spark, folder)))
    # Written as "[1, 2, 3]", which needs no string for every id.
    ids = F.replace(F.btrim(F.col("tokens").cast("string"), F.lit("[]")), F.lit(" "), F.lit(""))
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
