"""Random keys in texts, and what stands next to them."""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from kelvin.llm.secret_scan import find_secrets


def test_harmless_neighbours_do_not_hide_a_key(spark):
    # Made-up keys, joined to names and paths.
    key = "q7Zp0LmX2vRk9TbW4yNc"
    texts = [f"HTTP_SIGNING_KEY={key}", f"/www/{key}", f"example1/{key}==", f"sha256-{key}{key}=", "/wiki/List_of_Towns_in_2020_by_Size"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {0: [key], 1: [key], 2: [key + "=="], 3: [], 4: []}


@pytest.mark.parametrize("alphabet", [ascii_lowercase + ascii_uppercase + digits, ascii_lowercase + digits, ascii_uppercase + "234567"])
@pytest.mark.parametrize("size", [20, 32])
def test_random_keys_of_every_alphabet_are_found(spark, alphabet, size):
    rng = random.Random(size)  # made-up keys
    docs = spark.createDataFrame([(f"see {''.join(rng.choices(alphabet, k=size))} here",) for _ in range(1000)], "text string")
    assert find_secrets(docs).where("size(secrets) > 0").count() >= 940


def test_ids_and_names_are_no_keys(spark):
    texts = ["550e8400-e29b-41d4-a716-446655440000", "how-to-build-a-website-in-2024", "2024-01-09_run-17_part-0003", "MAX_RETRY_COUNT_2_SECONDS"]
    assert find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).where("size(secrets) > 0").count() == 0
