"""Reading raw CSV delivery files of any size from any Hadoop-compatible path.

Files become their lines with 1-based numbers (``file_name, line_no, line``), the same shape as
a stored delivery, so the header binding, typing and quarantine of ``csv_delivery`` apply
unchanged. Large files are read by several tasks. Lines end at ``\\n``; a carriage return
before it stays on the line and is removed by the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Read tasks up to which the table of file parts, at most a few dozen small rows a task, is
#: sent to all executors. Beyond, it is joined like any other table.
BROADCAST_TASKS = 20_000


def delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the CSV files at ``path`` (a file, a
    folder or a glob).

    Each part of a file numbers its own lines; the counts of the parts before it give the rest.
    Spark's reader drops a byte-order mark, which shows in the file's size, so it is put back.
    Files without any line give no rows.
    """
    text = spark.read.text(path, lineSep="\n")
    part = ["file_path", "part_start"]
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("part_start"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    parts = lines.groupBy(*part, "file_size").agg(
        F.min("at").alias("first_at"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    file = Window.partitionBy("file_path")
    before = F.sum("n").over(file.orderBy("part_start")) - F.col("n")
    # Three bytes of the mark, less one if the last line has no line break.
    marked = (F.col("file_size") - F.sum("bytes").over(file)).isin(2, 3)
    numbered = parts.select(*part, (before + 1 - F.col("first_at")).alias("shift"), marked.alias("marked"))
    if text.rdd.getNumPartitions() <= BROADCAST_TASKS:
        numbered = F.broadcast(numbered)
    line_no = F.col("at") + F.col("shift")
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return lines.join(numbered, part).select("file_name", line_no.alias("line_no"), line.alias("line"))
