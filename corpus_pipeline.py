"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory, from which
it may read ``labels`` or ``benchmark``. Every stage except the last preserves the input columns,
regardless of their names. All columns are nullable, texts may be of any length, and empty input
produces empty output. Documents with no words pass every filter but are excluded from the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.llm import corpus, decontamination, jaccard, mixing, templates, toxicity
from riskglass.llm.documents import WORD_PATTERN, pack_rows, unpack_rows
from riskglass.llm.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop documents that score 0.5 or higher.

    Duplicate rows are kept or dropped together. If there are no toxic labels, nothing is dropped.
    """
    labels = corpus.read_table(spark, sf_dir, "labels")
    model = corpus.train_toxicity_model(corpus.read_documents(spark, sf_dir), labels)
    return toxicity.drop_toxic(docs, model)


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines and drop documents left with no words as a result.

    Each template is kept in the document with the smallest id, so one copy of a widely duplicated
    article remains. ``n_chars`` is recomputed for modified texts. Duplicate rows are treated alike.
    """
    packed_df = pack_rows(docs).withColumn("text", F.col("row.text"))
    cleaned_df = templates.drop_template_lines(packed_df, keep_first=True)
    is_modified = F.col("n_dropped_lines") > 0
    text = F.col("text")
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_modified, F.length(text)).otherwise(
            F.col("row.n_chars")
        )
    return unpack_rows(
        cleaned_df.filter(~is_modified | text.rlike(WORD_PATTERN)), **updates
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each group."""
    return jaccard.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. If the benchmark is empty, nothing is dropped."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights while preserving the corpus size.

    The domain classifier is trained on the labelled documents in ``docs``. If there are none, each
    document with words is kept once. Adds or replaces ``domain``, ``rate`` and ``copy_no``.
    """
    classifier = corpus.train_domain_classifier(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return mixing.resample_documents(docs, classifier, corpus.MIXTURE)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each stage's output as a Parquet table."""
    docs = corpus.read_documents(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        table = materialise(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.close()
        docs, previous_table = table.rows, table
    return docs
