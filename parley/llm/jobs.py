"""Jobs over a corpus folder: each reads its tables from ``data_dir``, runs
one operator over all rows and returns a compact result."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import (
    contamination, credentials, language, licences, mixing, neighbours, packing, passages, pii, simhash, toxicity, whitening)
from parley.operators.ranking import running_total
from parley.session import materialize
from parley.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
# How much likelier a document labelled good or bad is drawn than one without a label.
GOOD, BAD = 2.0, 0.5
EMBEDDING_STEPS = 256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _id_bucket(buckets: int):
    """A document's fold: CRC-32 of its id written as text, modulo ``buckets``."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def toxicity_fold():
    """True for the quarter of documents that toxicity is never learned from."""
    return F.coalesce(_id_bucket(4) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of
    the labelled ones; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_id_bucket(5) == 0, F.lit(False))
    profiles = language.language_profiles(docs.where(~held_out))
    found = language.identify_language(F.col("text"), profiles)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the
    labelled ones; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~toxicity_fold()))
    return (docs.select("doc_id", toxicity_fold().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of it found."""
    return contamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 1024, with a
    checksum of the tokens in place of the tokens themselves.

    ``ranks_path`` defaults to the byte-pair ranks in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, ranks_path or default_ranks(), END_TOKEN, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many of each kind the fixed
    patterns find, a digest of their places, and the places of all found."""
    def joined(spans: str):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def number_of(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.train_tagger()).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", *map(number_of, pii.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known licence that a document is, or holds as a whole part. A table
    ``licences`` (licence, text) adds to the texts that the library knows."""
    known = list(licences.LICENCE_TEXTS)
    try:
        known += [tuple(r) for r in read_table(spark, data_dir, "licences").select("licence", "text").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return licences.scan_licences(read_table(spark, data_dir, "documents"), known)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every secret in the documents, with the forest's score."""
    return credentials.find_secrets(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document.

    Sources in code-point order weigh 5, 2, 1 and so on again, null last, and
    share as many words as there are. Documents labelled as good are drawn
    before others where a source isn't taken whole.
    """
    text = F.col("text")
    quality = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(text).alias("size"), F.xxhash64(text).alias("content"))
    worth = F.coalesce(BAD + (GOOD - BAD) * F.col("quality"), F.lit(1.0))
    docs = materialize(docs.join(quality, "doc_id", "left").select(
        "doc_id", "source", "size", mixing.draw_key(worth, F.col("doc_id"), F.col("content")).alias("key")))
    sources = running_total(docs.groupBy("source").agg(F.sum("size").alias("size")), [F.col("source").asc_nulls_last()], F.lit(1), "number")
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    sources = sources.withColumn("weight", F.get(weights, ((F.col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")))
    return (mixing.mix_sources(docs, mixing.share_targets(sources))
            .select("doc_id", "source", "size", "source_size", "target", "passes", "taken"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """Every embedding along the directions in which embeddings vary most, in
    units of their standard deviation.

    Components are rounded down to steps of 1/256. The directions are learned
    from each different vector once; copies are projected like any other row.
    """
    rows = whitening.usable_vectors(read_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * EMBEDDING_STEPS)).alias("x"))
    learned = whitening.fit_whitening(rows.select("x").distinct(), components)
    if learned is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.lit([float(v / learned.total_variance) for v in learned.variances])
    return (whitening.whiten(rows, learned)
            .select("vec_id", whitening.squared_deviation("x", learned).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(learned.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(learned.identity_error).alias("identity_error")))
