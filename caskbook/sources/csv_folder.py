"""Loading a landing folder of CSV exports as stored tables.

Every file whose name ends in ``.csv`` becomes a stored table named after the file without
that suffix, replacing any earlier version whole.  Files are read with their header row,
comma separators and double-quote quoting.  Empty fields and the tokens NA, N/A, null and None
become null; any other text, padding included, is kept as it is.

Column types are inferred from the whole file in one aggregation pass: a column whose
non-null values are all integers becomes bigint, all decimal numbers a decimal wide enough
for every value, anything else text (dates stay text).  Each file is one Spark job; its rows
are never collected.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.sources.store import replace_table

# Field texts read as missing, besides the empty field.
NULL_TOKENS = ["NA", "N/A", "null", "None"]
INTEGER_TEXT = r"^[+-]?[0-9]{1,18}$"
DECIMAL_TEXT = r"^[+-]?[0-9]*\.?[0-9]+$"
MAX_PRECISION = 38
PARALLEL_FILES = 4


def csv_files(spark: SparkSession, landing_dir: str) -> list[tuple[str, str]]:
    """(table name, path) of each entry directly in ``landing_dir`` whose name ends in .csv.

    An entry is a file, or a folder of part files as Spark writes them.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    paths = [(entry.getPath().getName(), entry.getPath().toString()) for entry in entries]
    return sorted((name[: -len(".csv")], path) for name, path in paths if name.endswith(".csv"))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file as text columns, with the NA-like tokens mapped to null."""
    raw = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(
        *[F.when(~F.col(f"`{c}`").isin(NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )


def infer_types(text: DataFrame) -> tuple[dict[str, str], int]:
    """The SQL type of each column, inferred from all of its non-null values, and the row count.

    Each value is classified once (0 null, 1 integer, 2 decimal, 3 text) and the column takes
    the widest class; decimal scale and integer digits come from the position of the point.
    """
    exprs = [F.count("*").alias("rows")]
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        kind = F.when(v.isNull(), 0).when(v.rlike(INTEGER_TEXT), 1).when(v.rlike(DECIMAL_TEXT), 2).otherwise(3)
        dot = F.instr(v, ".")
        sign = F.when(v.startswith("-") | v.startswith("+"), 1).otherwise(0)
        numeric = kind.isin(1, 2)
        exprs += [
            F.max(kind).alias(f"k{i}"),
            F.max(F.when(numeric & (dot > 0), F.length(v) - dot).otherwise(0)).alias(f"s{i}"),
            F.max(F.when(numeric, F.when(dot > 0, dot - 1).otherwise(F.length(v)) - sign)).alias(f"w{i}"),
        ]
    row = text.agg(*exprs).first()
    types = {}
    for i, c in enumerate(text.columns):
        kind = row[f"k{i}"] or 0
        if kind == 1:
            types[c] = "bigint"
        elif kind == 2:
            scale = row[f"s{i}"] or 0
            precision = max((row[f"w{i}"] or 0) + scale, 1)
            types[c] = f"decimal({precision},{scale})" if precision <= MAX_PRECISION else "string"
        else:
            types[c] = "string"
    return types, row["rows"]


def typed_table(text: DataFrame) -> tuple[DataFrame, int]:
    types, rows = infer_types(text)
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()]), rows


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of the file holds a line break: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def ingest_csv_folder(spark: SparkSession, landing_dir: str, store_dir: str) -> DataFrame:
    """Store each CSV file of ``landing_dir`` as a table; one row per file with its shape.

    Files are read in splits, except for those with line breaks inside quotes, read one per task.
    """

    def load(entry: tuple[str, str]) -> tuple[str, int, int]:
        name, path = entry
        typed, rows = typed_table(read_csv_text(spark, path, spans_lines(spark, path)))
        return name, rows, len(replace_table(typed, name, store_dir).columns)

    # Small files leave most of a cluster idle, so several are loaded at a time.
    with ThreadPoolExecutor(PARALLEL_FILES) as pool:
        shapes = list(pool.map(load, csv_files(spark, landing_dir)))
    return spark.createDataFrame(shapes, "table_name string, n_rows bigint, n_cols int")
