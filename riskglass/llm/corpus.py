"""Read a corpus stored as a folder of Parquet tables and train models from its labels.

``documents`` has doc_id, text, lang, source and n_chars. ``labels`` has quality and toxic, each 0
or 1, for a subset of doc_ids. ``benchmark`` has item_id and text, ``pages`` has page_id, url and
html, and ``conversations`` has conv_id, turn, role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskglass.llm.domains import DomainClassifier, fit_domain_classifier
from riskglass.llm.mixing import MixtureConfig
from riskglass.llm.scratch import materialise
from riskglass.llm.toxicity import ToxicityModel, fit_toxicity
from riskglass.operators.joins import broadcast_if_small
from riskglass.sources.folders import Folder

FOLDS = 5
LOW_QUALITY = "low_quality"
# English gets twice as many tokens as each other language; low-quality text gets a tenth as many.
MIXTURE = MixtureConfig({"en": 2.0, LOW_QUALITY: 0.1}, other_weight=1.0, max_rate=8.0)
# Spark's minimum input split size. A table with fewer bytes per core would leave cores idle.
BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small tables across cores as text processing is costly."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= num_cores:
        return docs
    fs, path = (Folder(spark, data_dir) / "documents.parquet").locate()
    is_small = fs.getContentSummary(path).getLength() < num_cores * BYTES_PER_CORE
    return docs.repartition(num_cores, "doc_id") if is_small else docs


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from toxicity training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~held_out()))


def train_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier with one domain for low-quality text and one per language for the rest.

    An id with conflicting quality labels counts as low quality. Values other than 0 or 1 are ignored.
    """
    quality_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    with materialise(quality_df) as quality_table:
        train_df = docs.select("doc_id", "text", "lang").join(
            broadcast_if_small(quality_table.rows), "doc_id"
        )
        domain = F.when(F.col("good") == 1, F.col("lang")).otherwise(LOW_QUALITY)
        return fit_domain_classifier(train_df.withColumn("domain", domain))
