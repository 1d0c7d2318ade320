"""Named jobs of this package: each reads tables of a data folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.decontamination import find_benchmark_passages
from kelvin.llm.embeddings import link_embeddings
from kelvin.llm.hosts import Rule, judge_pages
from kelvin.llm.near_duplicates import near_duplicates
from kelvin.llm.packing import pack_documents
from kelvin.llm.repeated_passages import remove_repeated_passages
from kelvin.llm import likelihood, quality, toxicity
from kelvin.llm.secret_scan import KINDS, find_secrets, span_text
from kelvin.sources.tables import read_table


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def default_tokenizer() -> str:
    """``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 ids.

    ``tokenizer`` is the path of a file of byte-level BPE ranks.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer or default_tokenizer(), ["doc_id"]).select(
        "document.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents", "doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))

    def count(kind: str) -> Column:
        spans = F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), _digest(span_text(known)).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if benchmark phrases cover at least a twentieth of its words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words(spans: Column) -> Column:
    """Words that merged spans cover."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that benchmark phrases cover, and the items they come from."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark", "item_id", "text"), ["doc_id"])
    found = found.withColumn("n_hit", hit_words(F.col("spans")))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def _remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: which part of the documents a row belongs to."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % divisor


def _labelled(spark: SparkSession, folder: str, label: str, learn: Column, most: int) -> DataFrame:
    """About ``most`` documents with a known ``label`` among the rows to learn from: ``(text, label)``."""
    labels = read_table(spark, folder, "labels", "doc_id", label).dropna().where(learn)
    labels = labels.groupBy("doc_id").agg(F.min(label).alias(label))
    chosen = quality.sampled(labels, F.col("doc_id"), most)
    return read_table(spark, folder, "documents", "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("document.doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, folder: str) -> quality.Network:
    """The quality classifier, from good labelled documents and a sample of all documents.

    A third of the documents, by a hash of their id, is left for testing.
    """
    learn = _remainder("doc_id", 3) != 1
    good = _labelled(spark, folder, "quality", learn & (F.col("quality") == 1), quality.SAMPLE_TEXTS)
    docs = read_table(spark, folder, "documents", "doc_id", "text").where(learn)
    web = quality.sampled(docs, F.col("doc_id"), quality.SAMPLE_TEXTS)
    return quality.train_quality(good.select("text", F.lit(True).alias("trusted"))
                                 .union(web.select("text", F.lit(False).alias("trusted"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; 1 is good."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder), ["doc_id"])
    return _judged(scored, _remainder("document.doc_id", 3) == 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled ones; a fifth of all is left for testing."""
    examples = _labelled(spark, folder, "toxic", _remainder("doc_id", 5) != 0, toxicity.SAMPLE_TEXTS)
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(examples), ["doc_id"])
    return _judged(scored, _remainder("document.doc_id", 5) == 0)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and which one of it is kept."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return near_duplicates(docs, ["doc_id"]).select("document.doc_id", "class_id", "kept")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors within each label."""
    return link_embeddings(read_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))


#: Sites that are always taken or never.
SITE_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
#: Characters of a document that its page carries as title.
TITLE_CHARACTERS = 60


def _title_key(text: Column) -> Column:
    """What a page's title and the document behind it have in common: its first words without marks and blanks."""
    return F.regexp_replace(F.substring(text, 1, TITLE_CHARACTERS), r"[^\p{L}\p{N}]+", "")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page, by site rules and by the reputation of its host.

    The outcome of a page is the quality label of the document with its title;
    if several labelled documents begin alike, it is their mean.
    """
    labels = read_table(spark, folder, "labels", "doc_id", "quality").dropna()
    docs = read_table(spark, folder, "documents", "doc_id", "text").select("doc_id", _title_key(F.col("text")).alias("title"))
    outcomes = docs.join(labels, "doc_id").groupBy("title").agg(F.avg("quality").alias("good"))
    title = F.regexp_extract("html", r"(?s)<title>(.*?)</title>", 1)
    for escape, mark in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(escape), F.lit(mark))
    pages = read_table(spark, folder, "pages", "page_id", "url", "html").select("page_id", "url", _title_key(title).alias("title"))
    return judge_pages(pages.join(outcomes.where("title <> ''"), "title", "left"), SITE_RULES)


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left when passages of earlier documents are removed."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return remove_repeated_passages(docs, ["doc_id"]).select(
        "document.doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How likely every document is, by word counts and by a small language model.

    Both learn from nine tenths of the documents, by a hash of their id.
    """
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    training = docs.where(_remainder("doc_id", 10) != 0)
    scored = likelihood.score_texts(docs, training, tokenizer or default_tokenizer(), ["doc_id"])
    return scored.select("document.doc_id", (_remainder("document.doc_id", 10) == 0).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
