import random

from pyspark.sql import functions as F

from clickcast.llm import sketch as s


def shingles(text, size=5):
    words = (text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_estimates_are_near_the_truth(spark):
    rng = random.Random(1)
    base = [f"w{k}" for k in range(3000)]
    rows = [(0, None, ""), (1, "one two", "one  two"), (2, "a b c d e f", " "), (3, "x " * 50000, "x x x x x")]
    for k in range(4, 40):  # invented texts that share a part
        a = rng.choices(base, k=rng.randint(1, 2500))
        rows.append((k, " ".join(a), " ".join(a[:len(a) * (k % 5) // 4] + rng.choices(base, k=400))))
    df = spark.createDataFrame(rows, "id int, a string, b string")
    a, b = s.sketch(F.col("a"), 256), s.sketch(F.col("b"), 256)
    made = df.select("id", a.alias("a"), b.alias("b"))
    out = made.select("id", s.resemblance(F.col("a"), F.col("b"), 256).alias("near"),
                      s.containment(F.col("a"), F.col("b"), 256).alias("inside"),
                      s.distinct_shingles(F.col("a"), 256).alias("n")).collect()
    for r, (_, x, y) in zip(sorted(out), rows):
        x, y = shingles(x), shingles(y)
        assert abs(r.near - (len(x & y) / len(x | y) if x | y else 1)) < 0.13
        assert abs(r.inside - (len(x & y) / len(x) if x else 1)) < 0.25
        assert abs(r.n - len(x)) <= 0.25 * len(x)


def test_sketches_of_parts_merge(spark):
    left, right = "a b c d e f g h i j k", "k l m n o p"
    df = spark.createDataFrame([(left, right)], "l string, r string")
    row = df.select(s.merged(s.sketch(F.col("l"), 9), s.sketch(F.col("r"), 9), 9).alias("m"),
                    s.smallest(F.concat(s.sketch(F.col("l"), 99), s.sketch(F.col("r"), 99)), 9).alias("w")).first()
    assert row.m == row.w and len(row.m) == 9
