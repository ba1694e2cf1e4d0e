"""Column expressions shared by the text operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from gridtide.functions.literals import quote_identifier

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quote_identifier(name))


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8, which Parquet allows but Python rejects, with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def text_or_empty(name: str) -> Column:
    """Return a column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(to_valid_utf8(name), lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return find_matches(text, f"{NON_WHITESPACE_PATTERN}+")


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy a condition."""
    return size(F.filter(items, condition)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for each array element."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan (by default, a cumulative sum) over an array of non-negative numbers.

    The stride doubles at each step. Appending to an accumulator array instead would copy it for every
    element, which takes minutes for a text with around ten thousand matches.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda total, i: combine(total, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            numbers,
            scan_step,
        )

    return let(values.cast("array<long>"), scan)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as ``kind:start:end,...``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, dropping existing columns with the same names.

    The struct is exploded from a single-element array. Otherwise Spark would inline its whole expression into every
    downstream filter on one of the fields and re-evaluate it there.
    """
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, explode(array(struct_col)))
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
