"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the output of the previous stage, and the input directory. All stages but the last
preserve their input columns, including nulls and extra columns with arbitrary names. Empty input produces empty
output, and text is never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from gridtide.llm.decontamination import find_contamination
from gridtide.llm.pieces import encode_pieces, load_vocabulary
from gridtide.llm.quality import evaluate_quality
from gridtide.llm.queries import read_table
from gridtide.llm.secret_scan import scan_secrets
from gridtide.llm.simhash import drop_near_duplicates
from gridtide.session import build_session
from gridtide.workspace import new_scratch_path


def _wrap_docs(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``doc`` struct, so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("doc"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return evaluate_quality(_wrap_docs(docs)).filter("kept").select("doc.*")


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash group, nulls last. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text in the benchmark. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_docs(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept; those with no secrets or text are unchanged."""
    redacted_doc = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    doc = when(size("secrets") > 0, redacted_doc).otherwise(col("doc"))
    return scan_secrets(_wrap_docs(docs)).select(doc.alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ID and its sampled tokens, verified by decoding. Empty text yields no tokens; null yields null."""
    return encode_pieces(docs.select("doc_id", "text"), load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage is checkpointed as Parquet under ``output`` (by default a new directory in ``spark.checkpoint.dir``)
    and read back by the next stage, so losing an executor recomputes at most one stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets a Parquet table for each stage"
    )
    args = parser.parse_args()
    print(run(build_session(), args.source, args.output).count(), "documents encoded")


if __name__ == "__main__":
    main()
