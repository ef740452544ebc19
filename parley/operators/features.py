"""Hashed n-gram features: term counts, IDF weights and TF-IDF entries.

Buckets come from ``pyspark.ml.feature.HashingTF`` (MurmurHash3 x86
32-bit of the UTF-8 bytes, seed 42, non-negative modulo), so the sparse
vectors used for training and the per-bucket tables agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 100


def hashing_tf(n: int, num_buckets: int = NUM_BUCKETS) -> HashingTF:
    return HashingTF(inputCol=f"ngrams_{n}", outputCol=f"tf_{n}", numFeatures=num_buckets)


def vector_entries(vec: Column) -> Column:
    """Non-zero entries of a vector as an array of struct(idx, value)."""
    arr = vector_to_array(vec)
    entries = F.transform(arr, lambda v, i: F.struct(i.alias("idx"), v.alias("value")))
    return F.filter(entries, lambda e: e["value"] != 0)


def hashed_entries(corpus: DataFrame, sizes: Sequence[int], num_buckets: int = NUM_BUCKETS,
                   extra: dict[int, Column] | None = None) -> DataFrame:
    """(speech_id, n, bucket, value) for every non-empty hash bucket of
    each n, from one pass over each speech; hashing runs in the JVM with no
    shuffle. ``extra`` adds single-entry blocks (for example the
    vocabulary score under a block number of the caller's choice)."""
    # HashingTF rejects null arrays; a speech without text has no grams.
    df = corpus.withColumns({f"ngrams_{n}": F.coalesce(F.col(f"ngrams_{n}"), F.array().cast("array<string>"))
                             for n in sizes})
    for n in sizes:
        df = hashing_tf(n, num_buckets).transform(df)
    blocks = [F.struct(F.lit(n).alias("n"), vector_entries(F.col(f"tf_{n}")).alias("e")) for n in sizes]
    for n, value in (extra or {}).items():
        entry = F.struct(F.lit(0).alias("idx"), value.cast("double").alias("value"))
        blocks.append(F.struct(F.lit(n).alias("n"),
                               F.filter(F.array(entry), lambda x: x["value"] != 0).alias("e")))
    return (df.select("speech_id", F.inline(F.array(*blocks)))
            .select("speech_id", "n", F.inline("e"))
            .select("speech_id", "n", F.col("idx").alias("bucket"), "value"))


def hashed_counts(corpus: DataFrame, sizes: Sequence[int], num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(speech_id, n, bucket, tf) for every bucket holding at least one gram."""
    return hashed_entries(corpus, sizes, num_buckets).withColumn("tf", F.col("value").cast("long")) \
        .select("speech_id", "n", "bucket", "tf")


def idf_weights(counts: DataFrame, n_docs: Column, sizes: Sequence[int], spark,
                num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """ln((N + 1) / (df + 1)) for every (n, bucket), empty buckets included.

    Document frequencies aggregate map-side to at most
    len(sizes) * num_buckets rows; the bucket grid has the same fixed size,
    so the join is between two tiny tables whatever the corpus size.
    """
    df = counts.groupBy("n", "bucket").agg(F.count(F.lit(1)).alias("df"))
    grid = (spark.range(len(sizes) * num_buckets)
            .select((F.element_at(F.array(*[F.lit(n) for n in sizes]),
                                  (F.col("id") / num_buckets).cast("int") + 1)).alias("n"),
                    (F.col("id") % num_buckets).cast("int").alias("bucket")))
    return (grid.join(F.broadcast(df), ["n", "bucket"], "left")
            .select("n", "bucket", F.coalesce("df", F.lit(0)).cast("long").alias("df"))
            .withColumn("weight", F.log((n_docs + 1).cast("double") / (F.col("df") + 1).cast("double"))))


def tfidf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """tf * weight per (speech, n, bucket), zero values dropped. The weight
    table has a fixed size (sizes x buckets), so it is broadcast."""
    return (counts.join(F.broadcast(weights.select("n", "bucket", "weight")), ["n", "bucket"])
            .select("speech_id", "n", "bucket", (F.col("tf") * F.col("weight")).alias("value"))
            .where(F.col("value") != 0))
