"""Parse each CSV payload against its own header, using only native Spark expressions.

Spark's CSV source applies one schema by position to all files, but these files differ in both their
columns and their column order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.functions.text import ascii_lower, trimmed
from motormart.operators.frames import with_computed_columns
from motormart.sources.landed import TRANSFER_PROBLEM, select_files_by_kind

# A field is an optional quoted section, possibly unterminated in a truncated file, followed by unquoted text.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_BYTE_ORDER_MARK = "\ufeff"
_FILE_COLUMNS = ("file_id", "area", "subject", "file_name", "modified_at")

# Error code for a file that cannot be read as text; null otherwise.
TEXT_PROBLEM = f"coalesce({TRANSFER_PROBLEM}, IF(try_validate_utf8(STRING(payload)) <> '', NULL, 'malformed'))"


def read_csv_files(
    landed_df: DataFrame,
    kind: str,
    column_mapping: Mapping[str, str],
    *,
    tidy_header: bool = False,
    required: bool = False,
    per_file: Sequence[str] = (),
) -> DataFrame:
    """Parse landed files of one kind into rows with a 1-based ``record_no``, the mapped string columns and ``problem``.

    ``column_mapping`` maps header names to output names. Duplicate header names resolve to the first occurrence,
    and missing columns and empty fields are null. ``tidy_header`` trims and lowercases header names before matching.
    ``fields`` holds the full record, and ``places`` holds the 1-based position of each mapped column.
    ``per_file`` adds SQL expressions that are evaluated once per file from its ``header`` and ``places``.

    A record whose field count differs from the header's is flagged as ``broken_record``. A file that is
    unreadable, or is missing a column when ``required`` is set, produces one row with a null ``record_no``.
    """
    text = F.ltrim(
        F.try_validate_utf8(F.col("payload").cast("string")), F.lit(_BYTE_ORDER_MARK)
    )
    files_df = with_computed_columns(
        select_files_by_kind(landed_df, kind),
        lines=F.regexp_extract_all(text, F.lit(_RECORD), 0),
    )

    header = _split_fields(F.get("lines", 0))
    if tidy_header:
        header = F.transform(header, lambda name: ascii_lower(trimmed(name)))
    files_df = with_computed_columns(files_df, header=header)
    files_df = with_computed_columns(
        files_df,
        places=F.array(*(F.array_position("header", name) for name in column_mapping)),
    )
    files_df = files_df.selectExpr(
        *_FILE_COLUMNS,
        "lines",
        "places",
        *per_file,
        "size(header) AS width",
        f"coalesce({TRANSFER_PROBLEM}, CASE WHEN header IS NULL THEN 'malformed' "
        f"WHEN {required} AND array_contains(places, 0) THEN 'missing_column' END) AS file_problem",
    )

    records_df = files_df.selectExpr(
        "* EXCEPT (lines)",
        "posexplode_outer(IF(file_problem IS NULL, slice(lines, 2, size(lines)), NULL)) AS (position, line)",
    ).where("line IS NOT NULL OR file_problem IS NOT NULL")
    return with_computed_columns(
        records_df, fields=_split_fields(F.col("line"))
    ).selectExpr(
        "* EXCEPT (position, line, width, file_problem)",
        "position + 1 AS record_no",
        *(
            f"nullif(get(fields, INT(places[{idx}]) - 1), '') AS {name}"
            for idx, name in enumerate(column_mapping.values())
        ),
        "coalesce(file_problem, IF(size(fields) = width, NULL, 'broken_record')) AS problem",
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, with a fast path for records that contain no quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
