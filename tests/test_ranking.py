import random

from pyspark.sql import functions as F

from parley.operators.ranking import numbered, running_total


def test_running_total_over_partitions(spark):
    rng = random.Random(0)
    rows = [(rng.randint(0, 5), i, rng.choice([None, 1, 10])) for i in range(2000)]
    table = spark.createDataFrame(rows, "a int, b int, n long").repartition(7)
    got = {(r["a"], r["b"]): r["total"] for r in running_total(table, [F.col("a").desc(), F.col("b")], F.col("n"), "total").collect()}
    total = 0
    for a, b, n in sorted(rows, key=lambda r: (-r[0], r[1])):
        total += n or 0
        assert got[a, b] == total
    assert running_total(table.limit(0), [F.col("a")], F.col("n"), "total").count() == 0


def test_numbers_have_no_gaps(spark):
    table = spark.range(1000).where("id % 7 < 3").repartition(5).where("id % 2 = 0")
    numbers = sorted(r["n"] for r in numbered(table, "n").collect())
    assert numbers == list(range(table.count()))
