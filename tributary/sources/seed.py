"""Loading a landing folder of seed CSV files into source tables.

The folder is listed without recursion; candidates are files whose name ends
in ``.csv`` (case-sensitive), taken in code-point order of their names.  Each
file becomes a table named after its normalised stem, with normalised column
names.  Files are parsed by Spark's CSV reader (header row, commas, double
quotes with doubled quotes inside, quoted line breaks, LF or CRLF, a leading
byte-order mark ignored), so a file is read by an executor task, never by the
driver.  Column types are inferred in one distributed pass: a column whose
non-empty values are all integers becomes ``bigint``, all numbers ``double``,
otherwise text; an empty field is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.names import normalize_name

CSV_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"', "quote": '"',
               "encoding": "UTF-8", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class SeedFile:
    name: str
    path: str
    length: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp, hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, folder: str) -> list[SeedFile]:
    """Files directly in ``folder`` (metadata only), in code-point name order.

    Raises if the folder does not exist.
    """
    hp, fs = _fs(spark, folder)
    if not fs.exists(hp) or not fs.getFileStatus(hp).isDirectory():
        raise FileNotFoundError(f"seed folder not found: {folder}")
    files = [SeedFile(st.getPath().getName(), st.getPath().toString(), int(st.getLen()))
             for st in fs.listStatus(hp) if st.isFile()]
    return sorted(files, key=lambda f: f.name)


def csv_candidates(spark: SparkSession, folder: str) -> list[SeedFile]:
    return [f for f in list_folder(spark, folder) if f.name.endswith(".csv")]


def stem(name: str) -> str:
    return name[: -len(".csv")] if name.endswith(".csv") else name


def table_names(spark: SparkSession, files: list[SeedFile]) -> DataFrame:
    """(file, stem, table_name) for the files, named by the normalisation rule."""
    rows = [(f.name, stem(f.name)) for f in files]
    df = spark.createDataFrame(rows, "file string, stem string")
    return df.select("file", "stem", normalize_name(F.col("stem")).alias("table_name"))


def readable_path(spark: SparkSession, f: SeedFile, scratch: str) -> str:
    """A path Spark's readers will open: Spark skips names starting with '_'
    or '.', so such a file is read from a copy in this run's scratch folder."""
    if not (f.name.startswith("_") or f.name.startswith(".")):
        return f.path
    jvm = spark.sparkContext._jvm
    src, fs = _fs(spark, f.path)
    dst = jvm.org.apache.hadoop.fs.Path(f"{scratch.rstrip('/')}/hidden-name-copies/x{f.name}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, src, dst.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()), dst, False,
        spark.sparkContext._jsc.hadoopConfiguration())
    return dst.toString()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All CSV records of one file as text columns _c0.._cN, with ``_row``
    (0 for the header).  A multi-line CSV file is read by one task in file
    order, so the header is the first row of its single partition."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    return df.withColumn("_row", F.monotonically_increasing_id())


def header(records: DataFrame) -> list[str]:
    """The header fields, a leading byte-order mark removed."""
    first = records.filter(F.col("_row") == 0).drop("_row").first()
    if first is None:
        return []
    names = ["" if v is None else v for v in first]
    if names:
        names[0] = names[0].lstrip("﻿")
    return names


def infer_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """Per column: bigint, double or string, from one aggregate over all rows."""
    if not columns:
        return {}
    checks = []
    for c in columns:
        v = F.col(c)
        checks.append(F.bool_and(v.isNull() | (v.try_cast("bigint").isNotNull() & v.rlike(INTEGER_RE))).alias(c + "__i"))
        checks.append(F.bool_and(v.isNull() | v.rlike(NUMBER_RE)).alias(c + "__n"))
        checks.append(F.count(v).alias(c + "__c"))
    r = rows.agg(*checks).first()
    out = {}
    for c in columns:
        if not r[c + "__c"]:
            out[c] = "string"
        elif r[c + "__i"]:
            out[c] = "bigint"
        elif r[c + "__n"]:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def read_seed_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """One seed file as typed rows with normalised column names.

    ``types`` (by normalised name) overrides the inferred type of a column.
    """
    recs = read_records(spark, path)
    names = header(recs)
    if not names:
        return spark.createDataFrame([], "_empty string").drop("_empty")
    raw_cols = [f"_c{i}" for i in range(len(names))]
    rows = recs.filter(F.col("_row") != 0).select(*raw_cols)
    norm = [r.table_name for r in spark.createDataFrame([(n,) for n in names], "stem string")
            .select(normalize_name(F.col("stem")).alias("table_name")).collect()]
    rows = rows.toDF(*norm)
    inferred = infer_types(rows, norm)
    inferred.update(types or {})
    return rows.select(*[F.col(c).try_cast(inferred[c]).alias(c) if inferred[c] != "string"
                         else F.col(c) for c in norm])


def header_names(spark: SparkSession, files: list[SeedFile], scratch: str) -> DataFrame:
    """(file, kind, position, original, normalized) for each file's stem and header fields."""
    rows = []
    for f in files:
        rows.append((f.name, "table", 0, stem(f.name)))
        if f.length > 0:
            for i, name in enumerate(header(read_records(spark, readable_path(spark, f, scratch))), 1):
                rows.append((f.name, "column", i, name))
    df = spark.createDataFrame(rows, "file string, kind string, position int, original string")
    return df.withColumn("normalized", normalize_name(F.col("original")))


def load_seed_folder(spark: SparkSession, folder: str, target_root: str, *,
                     min_files: int = 1, max_files: int | None = None,
                     replace_collisions: bool = False, scratch: str | None = None,
                     fmt: str = "parquet", jdbc_url: str | None = None,
                     jdbc_properties: dict | None = None) -> DataFrame:
    """Load the seed folder into tables and read back each table's row count.

    Fails when the folder is missing or holds fewer than ``min_files`` CSV
    files.  Loads the first ``max_files`` in name order (all when None).
    Two loaded files that normalise to one table name raise, unless
    ``replace_collisions`` is set, in which case the later file replaces the
    earlier.  Each target table is replaced (a Parquet folder under
    ``target_root``, or a JDBC table when ``jdbc_url`` is given).  Returns
    (table_name, source_file, n_rows).
    """
    files = csv_candidates(spark, folder)
    if len(files) < min_files:
        raise RuntimeError(f"expected at least {min_files} CSV files in {folder}, found {len(files)}")
    chosen = files if max_files is None else files[:max_files]
    names = {r.file: r.table_name for r in table_names(spark, chosen).collect()}
    owner: dict[str, SeedFile] = {}
    for f in chosen:
        t = names[f.name]
        if t in owner and not replace_collisions:
            raise ValueError(f"{owner[t].name} and {f.name} both load into table {t!r}")
        owner[t] = f
    scratch = scratch or f"{target_root.rstrip('/')}/_scratch"
    out = []
    for t, f in owner.items():
        df = read_seed_csv(spark, readable_path(spark, f, scratch))
        if not df.columns:
            # A table needs a column; an empty file leaves one without rows.
            df = spark.createDataFrame([], "value string")
        if jdbc_url:
            df.write.jdbc(jdbc_url, t, mode="overwrite", properties=jdbc_properties or {})
            n = spark.read.jdbc(jdbc_url, t, properties=jdbc_properties or {}).count()
        else:
            path = f"{target_root.rstrip('/')}/{t}"
            df.write.format(fmt).mode("overwrite").save(path)
            n = spark.read.format(fmt).load(path).count()
        out.append((t, f.name, n))
    return spark.createDataFrame(out, "table_name string, source_file string, n_rows bigint")
