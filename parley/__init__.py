"""parley: speech-transcript analytics on Spark.

Cleans transcripts, cuts them into stop-word-bounded phrases and n-grams,
scores vocabulary richness, builds hashed TF-IDF features and trains a
random-forest speaker classifier, together with the ingest, merge,
streaming and relational jobs around that work. Everything is expressed
as DataFrame / Spark SQL column expressions and standard ``pyspark.ml``
stages so that Catalyst plans it and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
