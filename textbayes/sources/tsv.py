"""Headerless, unquoted, tab-separated text folders: the exchange format of
every classifier stage.

Spark's CSV writer would quote a token holding a double quote, so rows are
joined with ``concat_ws`` and written with the plain text writer instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FORBIDDEN = "[\\t\\r\\n]"


def tsv_line(df: DataFrame, columns: Sequence[str], *, check: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the columns as text joined by tabs.

    Keys listed in ``check`` (all string columns by default) must not hold a
    tab, CR or LF, since such a value would shift or split fields on reading;
    a row that does fails the job with an error naming the column.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    checked = [c for c in (check if check is not None else columns) if c in string_cols]
    parts: list[Column] = []
    for c in columns:
        value = F.col(c).cast("string")
        if c in checked:
            value = F.when(
                F.col(c).rlike(_FORBIDDEN),
                F.raise_error(F.lit(f"tab or line end in column {c!r} cannot be exported")),
            ).otherwise(value)
        parts.append(value)
    return df.select(F.concat_ws("\t", *parts).alias("line"))


def write_tsv(df: DataFrame, columns: Sequence[str], path: str, *, sort_by: Sequence[str] = ()) -> None:
    """Writes ``columns`` of ``df`` as tab-separated lines to the new folder
    ``path``; ``sort_by`` orders the lines across the part files."""
    out = df.orderBy(*sort_by) if sort_by else df
    tsv_line(out, columns).write.mode("errorifexists").text(path)


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, line) for every line of every visible file in ``path``.

    Line numbers are not kept: files are split across tasks and read in
    parallel. ``file_path`` is Spark's URI of the part file.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
