"""File-folder readers: text lines, whole files, JSON Lines, delimited text,
sequence files, typed snapshots and a recursive file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of every file under ``path``.

    Lines end at ``\\n`` only, so a carriage return inside a line stays part of it.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its base name and full text, newlines included."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files and folders directly in ``folder``.

    Unlike Spark's readers, this lists empty files too.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively): name, path, size and modification time.

    File contents are not read.  Names starting with ``_`` or ``.`` are
    hidden, and empty files are left out.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path", "length", "modificationTime"))
    return (listing
            .where(F.col("length") > 0)
            .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
                    "path", F.col("length").cast("bigint").alias("length"),
                    F.col("modificationTime").alias("modified")))


def read_json_lines(spark: SparkSession, path: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """JSON Lines with the schema inferred from the data.

    ``fields`` that no row has are added as nulls: a writer leaves nulls out, so
    a field without a value anywhere is absent from the files.
    """
    rows = spark.read.json(path)
    return rows.withColumns({f: F.lit(None) for f in fields if f not in rows.columns})


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   header: bool = True, infer: bool = True) -> DataFrame:
    """Delimited text with a header line and inferred column types.

    Edge spaces of fields are kept; an empty field reads as null.
    """
    return spark.read.csv(path, sep=sep, header=header, inferSchema=infer,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_sequence_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Key/value pairs of a Hadoop sequence file as a two-column table."""
    pairs = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(pairs, schema)


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reload a typed snapshot written by ``sinks.snapshot.save_snapshot``.

    With ``schema`` the rows are conformed to it (columns matched by name,
    reordered and cast where the cast is safe); a missing column or an unsafe
    cast is an error rather than a silent change of type.
    """
    df = spark.read.parquet(path)
    return df.to(schema) if schema is not None else df
