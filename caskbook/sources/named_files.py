"""CSV files with names of the caller's choice, on any storage that Spark writes to.

Spark names its output files itself.  Here every file's rows are first written by one task to a staging
folder beside the target; each finished file is then renamed to its own name, which replaces the
file of an earlier run in one step.  Readers see the old file or the new one, whole.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame


def write_named_csv(rows: DataFrame, folder: str, file_name: Column, order_by: list[str]) -> list[str]:
    """Write ``rows`` as CSV files with a header into ``folder`` and return the files' names.

    Each row goes to the file that ``file_name`` gives for it, in the order of ``order_by``.  Other files in
    the folder stay.  Made for few files of moderate size: one task writes a whole file, and the names
    pass through the driver, which renames the files.
    """
    spark = rows.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    settings = spark._jsc.hadoopConfiguration()
    target = hadoop.Path(folder)
    files = target.getFileSystem(settings)
    target = files.makeQualified(target)
    staging = hadoop.Path(target, f"_staging-{uuid.uuid4().hex}")
    # Spark skips folders that begin with an underscore, so a reader of the target never meets staged files.
    named = rows.withColumn("_file", file_name).repartition("_file").sortWithinPartitions("_file", *order_by)
    named.write.partitionBy("_file").option("header", True).option("escape", '"').csv(staging.toString())

    context = hadoop.FileContext.getFileContext(target.toUri(), settings)
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    written = []
    for part in files.globStatus(hadoop.Path(staging, "_file=*/part-*")):
        staged = part.getPath()
        name = unquote(staged.getParent().getName().removeprefix("_file="))
        # Local folders keep a checksum beside each staged file; it would follow into the target.
        files.delete(hadoop.Path(staged.getParent(), f".{staged.getName()}.crc"), False)
        context.rename(staged, hadoop.Path(target, name), replace)
        written.append(name)
    files.delete(staging, True)
    return written
