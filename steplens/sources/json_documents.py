"""Strictly parse JSON run files into documents, entirely within the JVM.

A valid file contains exactly one object::

    {"id": "x", "stats": [{"id": "x", "state": "NEW", "utcTimeStamp": 1740960000000}, ...]}

The functions take rows of ``(file_name, modified_at, content)``, from a folder, a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.functions.documents import is_complete
from steplens.sources.dataset import STATS_TYPE

EMPTY_FILE = "empty file"
MALFORMED = "malformed"
MISSING_FIELD = "missing field"
UNLIMITED_LENGTH_OPTIONS = {"maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1)}

_EVENT_FIELDS = "id string, state string, utcTimeStamp bigint"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(2**31 - 1),
    **UNLIMITED_LENGTH_OPTIONS,
}
# The parser's limit on field name length is not configurable. The pattern matches each JSON string and captures
# its contents, unless it is a valid field name that may exceed that limit.
_LONG_NAME_THRESHOLD = 10_000
_STRING_UNLESS_LONG_NAME = rf'"(?:(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_LONG_NAME_THRESHOLD},}}+(?="\s*:)|((?:[^"\\]|\\.)*+))"'
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def filter_visible_files(files_df: DataFrame) -> DataFrame:
    """Filter out marker files and hidden files, whose names start with ``_`` or a dot."""
    return files_df.filter(
        "NOT startswith(file_name, '_') AND NOT startswith(file_name, '.')"
    )


def filter_json_files(files_df: DataFrame) -> DataFrame:
    """Return the visible files named ``*.json``."""
    return filter_visible_files(files_df).filter("endswith(file_name, '.json')")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each visible JSON file, accepting or rejecting it as a whole.

    Returns ``source_file, modified_at, content, status, reason, id, stats``. A rejected file has a reason and
    null ``id`` and ``stats``, so none of its data can reach a report.
    """
    parsed_df = _decode(
        filter_json_files(files_df), "document", f"struct<{_EVENT_FIELDS}>"
    ).selectExpr("*", "document.id", f"CAST(document.stats AS {STATS_TYPE}) AS stats")
    rejection_reason = (
        F.when(F.octet_length("content") == 0, EMPTY_FILE)
        .when(F.isnull("document"), MALFORMED)
        .when(~is_complete(), MISSING_FIELD)
    )
    validation_result = F.expr("""struct(
            if(reason IS NULL, 'accepted', 'rejected') AS status,
            reason,
            if(reason IS NULL, id, NULL) AS id,
            if(reason IS NULL, stats, NULL) AS stats
        )""")
    return parsed_df.withColumn("reason", rejection_reason).select(
        F.col("file_name").alias("source_file"),
        "modified_at",
        "content",
        _expand_struct_once(validation_result),
    )


def get_accepted_documents(validated_df: DataFrame) -> DataFrame:
    """Return ``source_file, id, stats`` for the files that :func:`validate_files` accepted."""
    return validated_df.filter("reason IS NULL").select("source_file", "id", "stats")


def parse_readable_documents(files_df: DataFrame) -> DataFrame:
    """Return ``source_file, id, stats`` for single-object JSON files with a ``stats`` array and integer timestamps.

    This is more lenient than :func:`validate_files`: any field may be missing, and non-object array elements become
    null. The one exception is a file with both a non-object element and an element nested over 1,000 levels deep.
    Such a file is dropped, as :func:`validate_files` also rejects it.
    """
    parsed_df = _decode(files_df, "document", f"struct<{_EVENT_FIELDS}>")
    # A single non-object element fails the typed parse, so reparse the few failed files element by element.
    parsed_df = _decode(
        parsed_df, "as_text", "string", F.when(F.isnull("document"), F.col("content"))
    )
    # Mask escaped quotes. Otherwise, an object parsed as text is indistinguishable from a string containing one.
    unquoted = F.regexp_replace("content", _ESCAPED_QUOTE_OR_BACKSLASH, "x")
    parsed_df = _decode(
        parsed_df, "unquoted", "string", F.when(F.isnotnull("as_text"), unquoted)
    )
    parsed_df = parsed_df.withColumn(
        "elements", F.zip_with("as_text.stats", "unquoted.stats", _decode_element)
    )
    document = F.expr(f"""struct(
            coalesce(document.id, as_text.id) AS id,
            coalesce(
                CAST(document.stats AS {STATS_TYPE}),
                CASE WHEN forall(elements, e -> e.corrupt IS NULL) THEN CAST(
                    transform(elements, e -> if(e IS NULL, NULL, struct(e.id, e.state, e.utcTimeStamp)))
                    AS {STATS_TYPE}
                ) END
            ) AS stats
        )""")
    documents_df = parsed_df.select(
        F.col("file_name").alias("source_file"), _expand_struct_once(document)
    )
    return documents_df.filter("stats IS NOT NULL")


def filter_json_object_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_name, content`` for single-object JSON files whose ``stats`` is an array of objects or nulls."""
    is_valid = _expand_struct_once(F.expr("struct(document.stats IS NOT NULL AS fits)"))
    parsed_df = _decode(files_df, "document", "struct<id string>")
    return (
        parsed_df.select("file_name", "content", is_valid).filter("fits").drop("fits")
    )


def _decode(
    files_df: DataFrame,
    output_col: str,
    element_type: str,
    content: Column | None = None,
) -> DataFrame:
    """Parse the content into ``output_col`` as ``struct<id, stats>``, or null unless it is one well-typed object.

    Spark's parser ignores everything after the first value, so it would accept a file containing two documents.
    The content is therefore parsed as the middle element of an array, between two sentinel objects that hold its
    hash. Both sentinels end up in the expected positions only if the content is exactly one value.
    """
    content = F.col("content") if content is None else content
    without_long_names = F.regexp_replace(content, _STRING_UNLESS_LONG_NAME, '"$1"')
    text = F.when(_may_have_long_name(content), without_long_names).otherwise(content)
    sentinel = F.concat(F.lit('{"seal":"'), "seal", F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items array<struct<id string, stats array<{element_type}>, seal string>>, corrupt string"
    document = F.expr(
        """CASE WHEN parsed.corrupt IS NULL AND array_size(parsed.items) = 3
                 AND get(parsed.items, 0).seal = seal AND get(parsed.items, 2).seal = seal
           THEN get(parsed.items, 1) END"""
    )
    return (
        files_df.withColumn("seal", F.xxhash64("content").cast("string"))
        .withColumn(
            "parsed",
            F.from_json(
                F.when(F.is_valid_utf8(content), wrapped), schema, _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(output_col, document)
        .drop("seal", "parsed")
    )


def _may_have_long_name(content: Column) -> Column:
    """Cheaply check for possible long field names, so nearly all files, even large ones, skip the regex rewrite."""
    long_string_pattern = rf'"[^"]{{{_LONG_NAME_THRESHOLD}}}|\\"'
    return (F.octet_length(content) > _LONG_NAME_THRESHOLD) & content.rlike(
        long_string_pattern
    )


def _decode_element(text: Column, unquoted: Column) -> Column:
    is_object = unquoted.startswith("{") & unquoted.contains('"')
    return F.when(
        is_object,
        F.from_json(text, f"{_EVENT_FIELDS}, corrupt string", _STRICT_JSON_OPTIONS),
    )


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns using a single-row generator.

    Catalyst inlines a projected expression into every downstream filter that references it, which would parse each
    file several times. It does not push filters down through a generator.
    """
    return F.inline(F.array(struct_col))
