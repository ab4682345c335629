import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(values):
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def records_df(spark, recs):
    """Broker records from (topic, value, partition, offset, minute) tuples;
    ``value`` is a str (encoded as UTF-8), bytes, or None for a tombstone."""
    from tributary.sources.records import RECORD_SCHEMA
    base = dt.datetime(2026, 3, 2)
    data = []
    for topic, value, partition, offset, minute in recs:
        if isinstance(value, str):
            value = value.encode("utf-8")
        data.append((None, value, topic, partition, offset, base + dt.timedelta(minutes=minute), 0))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def envelope(op, after=None, before=None, lsn=1, ts=1772409600000, tx=None, raw_after=None):
    """A change envelope as JSON text; ``raw_after`` is spliced in verbatim."""
    import json
    a = raw_after if raw_after is not None else json.dumps(after)
    t = "null" if tx is None else json.dumps({"id": tx})
    return (f'{{"before":{json.dumps(before)},"after":{a},"source":{{"lsn":{lsn},"ts_ms":{ts}}},'
            f'"op":{json.dumps(op)},"ts_ms":{ts + 5},"transaction":{t}}}')
