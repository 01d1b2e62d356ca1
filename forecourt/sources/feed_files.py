"""Line-by-line parsing of CSV feed files, so malformed lines can be quarantined with a reason.

A valid field either contains no commas or double quotes, or is fully quoted with embedded quotes
doubled. Spark's CSV reader silently repairs stray quotes and cannot always distinguish null, the
empty string and the literal `null`, each of which the load treats differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.casts import to_integer, to_number
from forecourt.functions.conditions import first_matching_label
from forecourt.schemas import STAGING
from forecourt.sources import files

HEADER = ",".join(STAGING.columns)

# Matches a field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read all files under `folder` as (file_name, line_text) rows.

    Any standard line ending is accepted by default. `file_name` is relative to `folder`, so it is
    stable if the folder moves. Part files written by `restore_files` use the original file's name.
    """
    lines = spark.read.schema("line_text string").text(
        folder, lineSep=line_end, recursiveFileLookup=True
    )
    # The path is URI-encoded, so escape plus signs to keep them from being decoded as spaces.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(path, F.lit(len(files.qualify_path(spark, folder)) + 2))
    file_name = F.regexp_replace(relative_path, r"\Afile_name=([^/]*)/.*", "$1")
    return lines.select(file_name.alias("file_name"), "line_text")


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived (file_name, line_text) rows as text files partitioned by file_name.

    Readers strip U+FEFF at the start of a file as a byte order mark. Records that start with it
    are preceded by an empty line, so they read back unchanged at any position in the file.
    """
    line = F.col("line_text")
    bom_safe = F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line)).otherwise(
        line
    )
    lines.select("file_name", bom_safe.alias("line")).write.partitionBy(
        "file_name"
    ).text(folder)


def _unquote(field: Column) -> Column:
    """Unquote a CSV field without trimming it. An unquoted empty field becomes null."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the nine parsed staging columns and a rejection `reason`, which is null for valid lines.

    Empty lines and headers are skipped.
    """
    line = F.col("line_text")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))
    tokenized = lines.filter(~line.isin("", HEADER)).withColumn("_fields", fields)
    unquoted = tokenized.withColumns(
        {
            name: _unquote(F.get("_fields", index))
            for index, name in enumerate(STAGING.columns)
        }
    )
    typed = unquoted.withColumns(
        {
            "id": to_integer(F.col("id")),
            "price": to_number(F.col("price")),
            "_has_price": F.isnotnull("price"),
        }
    )
    reason = first_matching_label(
        {
            "bad_quoting": "array_join(_fields, ',') <> line_text",
            "wrong_field_count": f"size(_fields) <> {len(STAGING.columns)}",
            "bad_id": "id IS NULL",
            "bad_price": "price IS NULL AND _has_price",
        }
    )
    return typed.select(*lines.columns, *STAGING.columns, reason.alias("reason"))
