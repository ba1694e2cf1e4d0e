"""Per-row reports that run each operator with its default settings on the tables of an input directory.

Reports contain digests instead of long texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from gridtide.llm.columns import count_where, split_words, format_spans
from gridtide.llm.decontamination import find_contamination
from gridtide.llm.licenses import FAMILY_NOTICES, scan_licenses
from gridtide.llm.main_text import extract_main_text, fit_weights, label_by_markup
from gridtide.llm.personal_data import ENTITY_RULES, sanitise
from gridtide.llm.pieces import encode_pieces, load_vocabulary
from gridtide.llm.quality import BASIC_THRESHOLDS, evaluate_quality
from gridtide.llm.secret_scan import GENERIC_RULES, scan_secrets
from gridtide.llm.simhash import group_near_duplicates
from gridtide.llm.substrings import remove_repeats


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _span_report_columns(spans: Column, kinds: list[str]) -> list[Column]:
    """Build report columns: span counts and a digest for the given kinds, followed by the list of all spans."""

    def count_kind(kind: str) -> Column:
        return count_where(spans, lambda span: span.kind == kind).alias(f"n_{kind}")

    digest = sha2(
        format_spans(F.filter(spans, lambda span: span.kind.isin(kinds))), 256
    )
    return [
        *map(count_kind, kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the credential spans in each document, with a count for each generic kind."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(_read_documents(spark, source)).select(
        "doc_id", *_span_report_columns(col("secrets"), kinds)
    )


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per document the number of words removed as duplicate passages (20+ words) and a digest of the rest."""
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return remove_repeats(_read_documents(spark, source)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages whose markup identifies the article."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's license labels. The base columns cover only exact matches of license family phrases."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices.label)), ",")

    phrases = [notice.phrase for notice in FAMILY_NOTICES]
    base_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(phrases) & (notice.edits == 0)
    )
    return scan_licenses(_read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices.first_word).alias("first_word"),
        array_max(base_notices.first_word).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
        format_spans(
            transform("notices", lambda notice: notice.withField("kind", notice.label))
        ).alias("spans"),
    )


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's spans of PII or terms that reveal it, and a digest of the sanitised text."""
    span_columns = _span_report_columns(
        col("pii"), [rule.kind for rule in ENTITY_RULES]
    )
    return sanitise(_read_documents(spark, source)).select(
        "doc_id", *span_columns, sha2("sanitised", 256).alias("sanitised_sha256")
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with the benchmark, flagging it as contaminated at 5% or more."""
    return find_contamination(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, source))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics, its failed rules, and whether it fails either basic rule."""
    basic_rules = lit([rule.name for rule in BASIC_THRESHOLDS])
    evaluated = evaluate_quality(_read_documents(spark, source)).withColumns(
        {
            "base_failed": arrays_overlap("failed_rules", basic_rules),
            "failed_rules": array_join("failed_rules", ","),
        }
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_columns, *evaluated.drop("text", *leading_columns).columns
    )


def sampled_pieces(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes back to the original text."""
    n_pieces = coalesce(array_size("piece_ids"), lit(0)).cast("long")
    encoded = encode_pieces(_read_documents(spark, source), load_vocabulary(model_file))
    return encoded.select("doc_id", n_pieces.alias("n_pieces"), "piece_ids", "lossless")
