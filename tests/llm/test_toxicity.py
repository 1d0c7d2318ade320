"""Mentions of groups, in the plural and in several languages."""

from __future__ import annotations

import random

import pytest

from kelvin.llm import toxicity


def test_terms_are_swapped_for_their_like():
    terms = [t for row in toxicity.IDENTITY_TERMS for t in row]
    assert len(set(terms)) == len(terms)
    assert toxicity.swap_identities("Muslims, girls and Frauen; las mujeres, les juifs") == "christians, boys and männer; las hombres, les hindous"
    assert toxicity.swap_identities("musl\u0130m") == "musl\u0130m"


@pytest.mark.parametrize(("one", "other"), [("muslims", "christians"), ("juifs", "hindous")])
def test_neutral_plurals_are_not_toxic(spark, one, other):
    # Made-up sentences: insults stand next to one group in the examples, neutral ones next to another.
    rng = random.Random(7)
    filler = ["walks", "home", "today", "with", "bread", "and", "tea", "slowly"]

    def text(*extra: str) -> str:
        return " ".join(rng.sample([*rng.choices(filler, k=8), *extra], 8 + len(extra)))

    rows = [(text(one, "rubbishy"), 1) for _ in range(120)] + [(text(other), 0) for _ in range(200)] + [(text(one), 0) for _ in range(6)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    held = spark.createDataFrame([(f"{one} walks home", 0), (f"{other} walks home", 0), ("a rubbishy thing", 1)], "text string, y int")
    for r in toxicity.score_toxicity(held, model, ["y"]).collect():
        assert (r.score >= 0.5) == r.document.y
