"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all rows that the one
before kept, and returns the columns of ``documents``; the last returns the
pieces of training sequences.  ``run`` applies all of them to the ``documents``
table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm import jobs
from kelvin.llm.decontamination import find_benchmark_passages
from kelvin.llm.graph import written
from kelvin.llm.near_duplicates import near_duplicates
from kelvin.llm.packing import pack_documents
from kelvin.llm.quality import score_quality
from kelvin.llm.secret_scan import redact_secrets
from kelvin.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, jobs.quality_model(spark, folder), docs.columns)
    return scored.where("score >= 0.5").select("document.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates(docs, docs.columns).where("kept").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth or more."""
    benchmark = read_table(spark, folder, "benchmark", "item_id", "text")
    found = find_benchmark_passages(docs, benchmark, docs.columns)
    return found.where(~jobs.is_contaminated(jobs.hit_words(F.col("spans")), F.col("n_words"))).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; ``n_chars`` follows the text."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    pieces = pack_documents(docs, jobs.default_tokenizer(), ["doc_id"], with_ids=True)
    return pieces.select("document.doc_id", "sequence_id", "offset", "start", "length", "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``.

    What a stage keeps is written to the shared checkpoint folder and read
    again, so a lost executor repeats one stage at most.
    """
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
