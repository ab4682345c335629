"""The two-level keyed scan equals plain windows, whatever the bucketing.
Rows are random and made up for the test, with one hot key and NULL values."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators.sequence import scan_by_key


def test_scan_equals_window(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        k = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        data.append((k, rnd.choice([None, 0, 1]), rnd.randint(0, 500), i,
                     rnd.choice([None, rnd.randint(0, 100)])))
    df = spark.createDataFrame(data, "k long, j int, t long, o long, v long")
    key, order = ["k", "j"], ["t", "o"]
    for width in (1, 7, 50, 10 ** 6):
        got = scan_by_key(df, key, order, F.floor(F.col("t") / width), prev=("v",), nxt=("v", "t"),
                          position="pos", prior_max="v")
        w = Window.partitionBy(*key).orderBy(*order)
        want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                         F.lead("t").over(w).alias("next_t"), F.row_number().over(w).alias("pos"),
                         F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_max_v"))
        cols = ["k", "j", "t", "o", "v", "prev_v", "next_v", "next_t", "pos", "prior_max_v"]
        assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
            sorted(map(tuple, want.select(*cols).collect()), key=str), width
