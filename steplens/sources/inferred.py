"""Parse run documents with a schema inferred across all of them, so that every nested field becomes a column."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from steplens.sources.json_documents import (
    UNLIMITED_LENGTH_OPTIONS,
    filter_json_object_files,
    filter_visible_files,
)
from steplens.sources.workspace import materialize

MAX_DEPTH = 40
MAX_NAME_LENGTH = 10_000

_STRING_OR_BRACKET = r'("(?:[^"\\]|\\.)*+")(\s*:)?|[][{}]'
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def infer_documents(files: DataFrame) -> DataFrame:
    """Parse files into ``(source_file, document)`` rows using an inferred schema.

    Only non-hidden files containing a single JSON object whose ``stats`` holds objects or nulls are parsed, and the
    schema is inferred from exactly those files. Mixed numeric types widen to floats; other mixed types become strings.
    Field names that differ only in case require a case-sensitive session. Values nested deeper than :data:`MAX_DEPTH`
    are kept as JSON strings, and field names too long for the parser are replaced by their SHA-256 digest.
    """
    spark = files.sparkSession
    source_json = F.to_json(F.struct(F.col("file_name").alias("source_file")))
    record = F.concat(
        F.lit('{"document":'),
        _is_storable(F.col("content")),
        F.lit(","),
        F.substr(source_json, F.lit(2)),
    )
    records = materialize(
        filter_json_object_files(filter_visible_files(files)).select(
            record.alias("record")
        )
    )
    if records.isEmpty():
        return records.selectExpr(
            "record AS source_file", "named_struct('stats', array(record)) AS document"
        )
    # Use the JVM reader: PySpark can only infer a column's schema via an RDD, serializing every record through Python.
    json_dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(mode="FAILFAST", **UNLIMITED_LENGTH_OPTIONS)
    return DataFrame(reader._jreader.json(json_dataset), spark).select(
        "source_file", "document"
    )


def _is_storable(content: Column) -> Column:
    """Return a valid JSON document, rewritten if needed to fit the nesting depth and field name length limits.

    Only the rare documents that exceed these limits are sent to the Python UDF.
    """

    def sanitize_json(text: str) -> str:
        parts, offset, depth = [], 0, 0
        for token in re.finditer(_STRING_OR_BRACKET, text):
            is_opening = token[0] in "[{"
            is_closing = token[0] in "]}"
            depth += is_opening - is_closing
            if is_opening and depth == MAX_DEPTH + 1:
                parts.append(text[offset : token.start()])
                offset = token.start()
            elif is_closing and depth == MAX_DEPTH:
                parts.append(json.dumps(text[offset : token.end()]))
                offset = token.end()
            elif token[2] and len(token[1]) > MAX_NAME_LENGTH and depth <= MAX_DEPTH:
                parts += [
                    text[offset : token.start()],
                    f'"{hashlib.sha256(token[1].encode()).hexdigest()}":',
                ]
                offset = token.end()
        return "".join(parts) + text[offset:]

    def sanitize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and sanitize_json(text) for text in texts.to_pylist()], pa.string()
        )

    options = {
        "maxNestingDepth": str(MAX_DEPTH),
        "columnNameOfCorruptRecord": "beyond",
        **UNLIMITED_LENGTH_OPTIONS,
    }
    over_limit_json = F.from_json(content, "id string, beyond string", options)[
        "beyond"
    ]
    return F.coalesce(F.arrow_udf(sanitize_batch, "string")(over_limit_json), content)


@dataclass(frozen=True)
class FieldAccessor:
    """Uniform access to a document field, whether its inferred type is a struct, an array or a string."""

    column: Column
    data_type: DataType = StringType()

    def __getitem__(self, name: str) -> FieldAccessor:
        """Return the nested field ``name``, which is null if it is missing or this value is not an object."""
        if not isinstance(self.data_type, StructType):
            return FieldAccessor(
                F.from_json(self.text(), StructType([StructField(name, StringType())]))[
                    name
                ]
            )
        if name in self.data_type.names:
            return FieldAccessor(self.column[name], self.data_type[name].dataType)
        return FieldAccessor(F.lit(None).cast("string"))

    def elements(self) -> FieldAccessor:
        """Return the value as an array, or null if it is not an array."""
        if isinstance(self.data_type, ArrayType):
            return self
        array_type = ArrayType(StringType())
        return FieldAccessor(F.from_json(self.text(), array_type), array_type)

    def text(self) -> Column:
        """Return strings unchanged and serialize any other value as JSON."""
        is_nested = isinstance(self.data_type, (StructType, ArrayType))
        return F.to_json(self.column) if is_nested else self.column.cast("string")

    def number(self, data_type: str) -> Column:
        """Cast a number or numeric string to ``data_type``, returning null if it is non-numeric or does not fit."""
        return F.when(self.text().rlike(_JSON_NUMBER), self.text().try_cast(data_type))


def extract_events_with_metadata(documents: DataFrame) -> DataFrame:
    """Explode :func:`infer_documents` output into one row per event with worker, error and document ``meta`` fields."""
    document = FieldAccessor(F.col("document"), documents.schema["document"].dataType)
    stats = document["stats"].elements()
    tags = document["meta"]["tags"].elements()
    tag_strings = F.transform(
        tags.column, lambda tag: FieldAccessor(tag, tags.data_type.elementType).text()
    )
    document_fields = documents.select(
        "source_file",
        document["id"].text().alias("doc_id"),
        document["meta"]["version"].number("double").alias("meta_version"),
        F.array_join(tag_strings, ",").alias("meta_tags"),
        stats.column.alias("stats"),
    )
    event = FieldAccessor(F.col("event"), stats.data_type.elementType)
    timestamp_ms = event["utcTimeStamp"].number("decimal(38, 18)")
    return document_fields.select(
        "*", F.posexplode("stats").alias("pos", "event")
    ).select(
        "source_file",
        F.col("pos").cast("bigint"),
        "doc_id",
        event["id"].text().alias("run_id"),
        event["state"].text().alias("state"),
        F.when(
            timestamp_ms == F.floor(timestamp_ms), timestamp_ms.try_cast("bigint")
        ).alias("ts_ms"),
        event["worker"].text().alias("worker"),
        *(
            event["error"][name].text().alias(f"error_{name}")
            for name in ("code", "retry", "trace")
        ),
        "meta_version",
        "meta_tags",
    )
