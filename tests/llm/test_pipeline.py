"""Every stage from raw documents to training sequences, each on its own input, with odd rows and clashing columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from kelvin.llm.packing import byte_pair_encoder
from kelvin.llm.jobs import default_tokenizer
from tests.compare import data_dir

FOLDER = data_dir("sf0.001")
#: Columns that stages could confuse with their own.
CLASHES = ("secrets", "score", "spans", "kept", "document", "class_id", "n_words", "length")
#: Made up for the test; it opens nothing.
SECRET = "password = Zx81kk20qpLm"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def rows(spark):
    benchmark = max((r.text for r in spark.read.parquet(f"{FOLDER}/benchmark.parquet").collect() if r.text), key=len)
    near = prose(1).split(" ")
    near[-1] = "changed"
    return [(1, prose(1)), (2, prose(1)), (3, " ".join(near)), (4, prose(4)), (5, prose(5)), (5, prose(5)),
            (6, benchmark), (7, f"{prose(7)} {SECRET} {prose(8)}"), (8, None), (9, ""), (None, prose(9)),
            (10, "word " * 20_000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame([(i, t, None if t is None else len(t)) for i, t in rows],
                                 "doc_id bigint, text string, n_chars bigint")
    return made.select("doc_id", "text", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), "n_chars",
                       *[F.lit(i).alias(c) for i, c in enumerate(CLASHES)]).repartition(3).cache()


def ids(df) -> Counter:
    return Counter(r.doc_id for r in df.collect())


def test_one_of_each_class_without_a_shuffle_of_texts(spark, docs):
    """Joins as between large tables, which Spark would not send to all tasks by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pipeline.keep_one_of_each_class(spark, docs, FOLDER)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert ids(found) == Counter([1, 4, 5, 6, 7, 8, 9, None, 10])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stages_keep_columns_and_take_empty_tables(spark, docs, stage):
    assert stage(spark, docs, FOLDER).dtypes == docs.dtypes
    assert stage(spark, docs.where("false"), FOLDER).count() == 0


def test_good_texts_stay(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    kept = pipeline.keep_good_texts(spark, docs, data_dir("sf0.01")).select("doc_id", F.lit(True).alias("stays"))
    judged = labels.join(docs.select("doc_id"), "doc_id").join(kept, "doc_id", "left").select(
        "quality", F.coalesce("stays", F.lit(False)).alias("stays")).where("quality IS NOT NULL").collect()
    assert sum(r.stays == (r.quality == 1) for r in judged) > 0.97 * len(judged)


def test_one_of_each_class_stays(spark, docs):
    left = ids(pipeline.keep_one_of_each_class(spark, docs, FOLDER))
    assert left[1] + left[2] + left[3] == 1 and left[5] == 1
    assert all(left[i] == 1 for i in (4, 6, 7, 10, None))


def test_contaminated_documents_go(spark, docs, rows):
    want = Counter(i for i, _ in rows)
    want.pop(6)
    assert ids(pipeline.drop_contaminated(spark, docs, FOLDER)) == want


def test_secrets_are_masked(spark, docs, rows):
    found = pipeline.mask_secrets(spark, docs, FOLDER).collect()
    assert Counter((r.doc_id, r.text) for r in found if r.doc_id != 7) == Counter(r for r in rows if r[0] != 7)
    (masked,) = (r.text for r in found if r.doc_id == 7)
    assert "Zx81kk20qpLm" not in masked and masked.startswith(prose(7)) and masked.endswith(prose(8))
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_sequences_hold_whole_texts(spark, docs, rows):
    encode, pieces = byte_pair_encoder(default_tokenizer()), defaultdict(list)
    for p in pipeline.pack(spark, docs, FOLDER).collect():
        assert p.offset + p.length <= 1024
        pieces[p.doc_id].append((p.start, p.ids))
    for doc_id, text in rows:
        if doc_id != 5:  # repeated rows have their pieces twice
            assert [i for _, part in sorted(pieces[doc_id]) for i in part] == [*encode(text or ""), 0]
