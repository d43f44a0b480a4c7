import random

from pyspark.sql import functions as F

from wardcast.llm.top_matches import top_matches

SCHEMA = "vec_id long, vector array<bigint>, score string, id int"


def brute_force(rows, k):
    known = {(i, tuple(v)) for i, v in rows if i is not None and v is not None and None not in v}
    out = []
    for q, a in sorted(known):
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in known if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def found(spark, rows, k):
    table = spark.createDataFrame([(i, v, None, 1) for i, v in rows], SCHEMA)
    return sorted(map(tuple, top_matches(table, F.col("vec_id") % 5 == 0, k).collect()))


def test_matches_equal_brute_force(spark):
    rnd = random.Random(4)
    vectors = [[rnd.randint(-900, 900) for _ in range(7)] for _ in range(260)]
    vectors += [vectors[3]] * 60 + [[x + rnd.randint(-5, 5) for x in vectors[8]] for _ in range(40)]
    rnd.shuffle(vectors)
    rows = list(enumerate(vectors))
    assert found(spark, rows, 10) == brute_force(rows, 10)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, None), (5, [1, None]), (None, [9, 9]), (10, [1]), (11, []), (12, [0, 0]), (15, [-3, -3]), (16, [-3, -3])]
    assert found(spark, rows, 3) == brute_force(rows, 3)
    assert found(spark, [(0, [4])], 3) == found(spark, [], 3) == found(spark, [(5, []), (1, None)], 3) == []
