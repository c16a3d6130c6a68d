"""Readers and writers for RFC 4180 CSV with a header row: UTF-8, doubled quotes and empty fields for nulls.

A dataset is a single ``NAME.csv`` file or a ``NAME.csv`` folder of part files that each start with the header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tunetally import files
from tunetally.functions.text import column
from tunetally.schema import TEXT, columns
from tunetally.sources.literals import create_empty_df

SUFFIX = ".csv"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Multiline CSV files are not splittable, so keep part files small.
RECORDS_PER_PART = 1_000_000
# Bytes of CSV input, compressed or not, that one task can group in memory.
CSV_TASK_BYTES = 32 * 2**20

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
# Much faster than the default compression level, with only slightly larger files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def list_csv_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the datasets directly inside ``folder``, without the ``.csv`` suffix.

    The suffix is case-sensitive. Names starting with a dot or an underscore raise ``ValueError`` because Spark cannot
    read them. The exception is macOS ``._`` metadata files, which are skipped.
    """
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.endswith(SUFFIX) and not name.startswith("._")
    ]
    if hidden := [name for name in names if name[0] in "._"]:
        raise ValueError(
            f"Rename {', '.join(hidden)} in {folder}: Spark reads no name that starts with '.' or '_'"
        )
    return [name.removesuffix(SUFFIX) for name in names]


def csv_path(folder: str, table: str) -> str:
    """Return the path of the CSV dataset for ``table`` in ``folder``."""
    return f"{folder}/{table}{SUFFIX}"


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV dataset as string columns named by its header.

    The read fails if part files have different headers, and a dataset without a header has no columns. Multiline
    files are not splittable; if no field contains a line break, pass ``line_breaks=False`` to split them across tasks.
    Inside quoted fields, the file's line terminator is normalized to a line feed.
    """
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    ).csv(path)


def read_csv_stream(
    reader: DataStreamReader, path: str, header: Sequence[str]
) -> DataFrame:
    """Stream CSV files as string columns. A file whose header does not match ``header`` fails the stream."""
    return (
        reader.schema(_string_schema(header))
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, compress: bool = False) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and return the written data as string columns.

    Values round-trip unchanged, except that empty strings read back as null and timestamps lose fractional seconds.
    With ``compress`` the part files are gzipped, which :func:`read_csv` handles transparently.
    """
    header = df.columns
    if not header:
        create_empty_df(df.sparkSession, _string_schema(["line"])).write.mode(
            "overwrite"
        ).text(path)
        return df.limit(0)
    # With a single column, an empty field must be quoted or its record would be a blank line, which readers skip.
    is_single_column = len(header) == 1
    if is_single_column:
        df = df.select(
            F.coalesce(column(header[0]).cast("string"), F.lit("")).alias(header[0])
        )
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        **(_GZIP_OPTIONS if compress else {}),
        emptyValue='""' if is_single_column else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIME_FORMAT,
        timestampNTZFormat=TIME_FORMAT,
        maxRecordsPerFile=RECORDS_PER_PART,
    ).csv(path)
    return (
        df.sparkSession.read.schema(_string_schema(header))
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def _string_schema(column_names: Sequence[str]) -> StructType:
    return columns(**dict.fromkeys(column_names, TEXT))
