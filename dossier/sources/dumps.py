"""Split JSON dump files into source rows. Each file holds an array of profile documents or a single document."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from dossier.functions.documents import (
    DOCUMENT_COLUMN,
    JSON_WHITESPACE,
    member,
    with_document,
)
from dossier.operators.skew import lookup_join, measure_size
from dossier.sources.large_files import RECORDS_BEFORE, records_before

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEXT_DELIMITER = re.compile(f"{JSON_WHITESPACE}(.?){JSON_WHITESPACE}")


def split_dumps(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one ``(id, profile)`` row per element, with a 1-based ``position``.

    ``profile`` is the element's raw text. Content that isn't exactly one valid JSON value yields a single row at
    position 0, with no partial recovery. An empty array yields a single row with a null position. No shuffle is
    needed: the scan packs small files into balanced splits, and large files are already chunked.
    """
    elements = coalesce(
        arrow_udf(_split_dump_batch, "array<string>")("content"), array(lit(None))
    )
    offset = col("offset")
    position = when(isnotnull("profile"), records_before(files) + offset + 1).when(
        offset.isNotNull(), 0
    )
    elements_df = files.select(
        "*", posexplode_outer(elements).alias("offset", "profile")
    ).drop("content")
    parsed_df = with_document(elements_df, "profile")
    return parsed_df.withColumns({"position": position, "id": member("_id.$oid")}).drop(
        "offset", DOCUMENT_COLUMN
    )


def _split_dump_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        (_elements(content.as_py() or "") for content in contents),
        pa.list_(pa.string()),
    )


def _elements(content: str) -> list[str] | None:
    """Return the raw text of each array element or of a single value, or None if the JSON is invalid.

    Spark's built-in parsers would reserialize the values instead of preserving their text.
    """
    # Only value boundaries matter here. parse_constant=int makes NaN and Infinity raise like any other invalid JSON.
    decoder = json.JSONDecoder(
        object_pairs_hook=len, parse_int=len, parse_float=len, parse_constant=int
    )
    delimiter = _NEXT_DELIMITER.match(content)
    elements = []
    try:
        if delimiter[1] != "[" or content.startswith("]", delimiter.end()):
            return [] if decoder.decode(content) == [] else [content.strip()]
        while not elements or delimiter[1] == ",":
            end = decoder.raw_decode(content, delimiter.end())[1]
            elements.append(content[delimiter.end() : end])
            delimiter = _NEXT_DELIMITER.match(content, end)
    except (ValueError, RecursionError):
        return None
    return elements if (delimiter[1], delimiter.end()) == ("]", len(content)) else None


def is_bad_file() -> Column:
    """Return a predicate matching the ``split_dumps`` rows that represent unreadable or malformed files."""
    return col("position") == 0


def propagate_file_errors(elements_df: DataFrame) -> DataFrame:
    """Mark an entire file as bad if any of its chunks is bad. ``elements_df`` is evaluated multiple times."""
    if RECORDS_BEFORE not in elements_df.columns:
        return elements_df
    elements_df = elements_df.drop(RECORDS_BEFORE)
    bad_files_df = elements_df.where(is_bad_file()).distinct()
    valid_df = lookup_join(
        elements_df,
        measure_size(bad_files_df.select("file_name")),
        ["file_name"],
        "left_anti",
        ["position"],
    )
    return valid_df.unionByName(bad_files_df)
