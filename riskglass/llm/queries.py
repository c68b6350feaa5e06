"""Predefined queries over a corpus folder, each using its operator's production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.llm import (
    corpus,
    decontamination,
    jaccard,
    mixing,
    quality,
    substrings,
    warc,
)
from riskglass.llm.corpus import read_documents, read_table
from riskglass.llm.documents import compute_once, words
from riskglass.llm.scratch import materialise
from riskglass.llm.templates import drop_template_lines
from riskglass.llm.toxicity import score_toxicity
from riskglass.sources.folders import resolve_output_folder


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that meet the language and low-quality mixture weights."""
    docs = read_documents(spark, data_dir)
    classifier = corpus.train_domain_classifier(
        docs, read_table(spark, data_dir, "labels")
    )
    return mixing.fit_sampling_rates(docs, classifier, corpus.MIXTURE).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    flagged_df = decontamination.flag_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_overlaps", "longest_overlap")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics, apply line filters, and flag documents that pass the quality checks."""
    quality_df = quality.clean_lines(
        quality.add_text_metrics(read_documents(spark, data_dir))
    )
    return quality_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT base_failed AND kept AS kept",
        *[f"n_{rule}_lines" for rule in quality.RULES],
        "lost_share",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 20% of the labels held out for evaluation."""
    docs = read_documents(spark, data_dir)
    model = corpus.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.cluster_by_jaccard(read_documents(spark, data_dir)).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and hash the remainder."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_documents(spark, data_dir)
    )
    return compute_once(
        deduplicated_df.select("doc_id", "text", "n_removed"), kept=words("text")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return the record metadata."""
    folder = resolve_output_folder(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = materialise(warc.read_archives(folder).drop("payload", "url")).rows
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    cleaned_df = drop_template_lines(read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_dropped_lines", "text")
