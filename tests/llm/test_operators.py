"""Operators on training text against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelvin.llm import likelihood, near_duplicates, repeated_passages, toxicity
from kelvin.llm.decontamination import find_benchmark_passages
from kelvin.llm.embeddings import link_embeddings
from kelvin.llm.hosts import Rule, judge_pages
from kelvin.llm.packing import Limits, Packer, byte_pair_encoder, pack_documents, pack_examples
from kelvin.llm.quality import score_quality, train_quality
from kelvin.llm.secret_scan import KINDS, find_secrets, redact_secrets

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random words, with exact and near copies, repeated words, and odd texts."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "bcdfgé" for b in "aeiou"] + ["A", "the", "the"]
    texts: list[str | None] = [None, "", "  \n", "one", "one  ", "a " * 300, "x\x00y"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.5 or len(texts) < 9:
            texts.append(" ".join(rng.choices(words, k=rng.randint(1, 150))))
        else:
            copy = (rng.choice(texts[7:]) or "").split(" ")
            for _ in range(rng.choice([0, 1, 1, 3, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join([" ".join(copy), *(["tail"] if kind > 0.9 else [])]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(made_up_texts(1))]
    rows += [(None, rows[9][1], "x", 2), rows[10], rows[10]]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int").repartition(3)


def groups(n: int, linked) -> list[int]:
    """Smallest member that each of n items reaches."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(a):
                if low[a] != low[b] and linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    bags = []
    for r in rows:
        w = SPACES.findall(r.text or "")
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else None)

    def linked(a: int, b: int) -> bool:
        if not bags[a] or not bags[b]:
            return False
        both = sum((bags[a] & bags[b]).values())
        return both >= 0.8 * sum((bags[a] | bags[b]).values())

    low = groups(len(rows), linked)
    members = defaultdict(list)
    for i, g in enumerate(low):
        members[g].append(rows[i].doc_id)
    want = Counter((r.doc_id, min((x for x in members[g] if x is not None), default=None)) for r, g in zip(rows, low, strict=True))
    got = near_duplicates.near_duplicates(docs, ["doc_id", "spans"]).collect()
    assert Counter((r.document.doc_id, r.class_id) for r in got) == want
    assert sum(r.kept for r in got) == len(members)


def test_signatures_agree_as_often_as_bags_overlap():
    rng = np.random.default_rng(2)
    shingle = rng.integers(0, 2**63, 50, dtype=np.uint64)
    a, b = rng.integers(1, 20, 50), rng.integers(1, 20, 50)
    signed = near_duplicates.bag_min_hash(np.repeat([0, 1], 50), np.tile(shingle, 2), np.concatenate([a, b]), 2, 4000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


@pytest.mark.parametrize("crowd", [0, 200])
def test_repeated_passages_match_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "BUCKET_DOCUMENTS", crowd)
    rows = [(r.doc_id, SPACES.findall(r.text or "")) for r in docs.collect()]
    low: dict[tuple, int] = {}
    for i, w in rows:
        for k in range(len(w) - 49 if i is not None else 0):
            low[tuple(w[k : k + 50])] = min(i, low.get(tuple(w[k : k + 50]), i))
    want = Counter()
    for i, w in rows:
        keep = [True] * len(w)
        for k in range(len(w) - 49 if i is not None else 0):
            if low[tuple(w[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        want[i, len(w), len(w) - sum(keep), " ".join(x for x, y in zip(w, keep, strict=True) if y)] += 1
    got = repeated_passages.remove_repeated_passages(docs, ["doc_id"]).collect()
    assert Counter((r.document.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want


@pytest.mark.parametrize("size", [8_000_000, 300])
def test_benchmark_passages_match_brute_force(spark, docs, monkeypatch, size):
    monkeypatch.setattr("kelvin.llm.decontamination.BENCHMARK_BYTES", size)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    items = [(1, texts[9]), (2, (texts[12] or "")[:40]), (3, "one"), (4, None), (5, ""), (None, "a"), (3, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    phrases = defaultdict(set)
    for i, t in items:
        w = words.findall((t or "").lower())
        for k in range(max(1, len(w) - 12) if w and i else 0):
            phrases[tuple(w[k : k + 13])].add(str(i))
    want = Counter()
    for r in docs.collect():
        w, hit, found = words.findall((r.text or "").lower()), set(), set()
        for p, ids in phrases.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit.update(range(k, k + len(p)))
                    found |= ids
        want[r.doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    got = find_benchmark_passages(docs, benchmark, ["doc_id"]).collect()
    assert Counter((r.document.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in got) == want


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in base[i % 12] + rng.normal(size=8) * 0.12], i % 2) for i in range(80)]
    rows += [(80, rows[0][1], 0), (81, [0.0] * 8, 0), (82, None, 1), (83, [float("nan")] * 8, 1), (84, rows[2][1], None), (85, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = [np.array(e) / np.linalg.norm(e) if lab is not None and e and np.isfinite(e).all() and any(e) else None
            for _, e, lab in rows]

    def linked(a: int, b: int) -> bool:
        return a != b and unit[a] is not None and unit[b] is not None and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98

    low = groups(len(rows), linked)
    want = {i: (sum(linked(i, j) for j in range(len(rows))), low[i], low[i] == i) for i in range(len(rows))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(vectors).collect()} == want


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials in the shapes that the scan knows.
    key, random_key = "AKIA" + "ABCDEFGH12345678", "q7Zp0LmX2vRk9TbW4yNc"
    texts = [f"é token = \"{'0a' * 20}\" end", f"secret=token = abcdef {key}!", f"see {random_key} here",
             "Donaudampfschifffahrtsgesellschaft https://example.com/aaaa1111bbbb2222", "password: abc", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert ("assign", 2, 51) in found[0] and ("hex", 11, 51) in found[0]
    assert [s[0] for s in found[1] if s[0] != "entropy"] == ["access"]
    assert found[2] == [("entropy", 4, 24)]
    assert found[3] == found[4] == found[5] == found[6] == []
    masked = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert masked[0] == 'é [secret]" end' and masked[2] == "see [secret] here" and masked[3] == texts[3] and masked[6] is None


def test_packing_is_a_round_trip(docs):
    encode = byte_pair_encoder(TOKENIZER)
    rows = docs.collect()
    pieces = pack_documents(docs, TOKENIZER, ["doc_id", "text"], Limits(64, 5, 64), with_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.document.doc_id, p.document.text].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for r in rows:
        copies = sum(x.doc_id == r.doc_id and x.text == r.text for x in rows)
        whole, parts = [*encode(r.text or ""), 0], sorted(texts[r.doc_id, r.text])
        assert all(part == whole[start : start + len(part)] for start, part in parts)
        assert sum(len(part) for _, part in parts) == copies * len(whole)
    for found in sequences.values():
        ends = [0, *(a + n for a, n in sorted(found))]
        assert [a for a, _ in sorted(found)] == ends[:-1] and ends[-1] <= 64 and len(found) <= 5


def test_pieces_are_in_order_and_leave_little_padding(spark):
    encode = byte_pair_encoder(TOKENIZER)
    rows = [(i, None if i % 3 else "a" * (i % 2)) for i in range(3000)] + [(5000, "one two " * 3000), (5001, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    texts, used = defaultdict(list), defaultdict(int)
    for p in pack_documents(docs, TOKENIZER, ["doc_id"], with_ids=True).collect():
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) and len(p.ids) == p.length
        texts[p.document.doc_id].append((p.start, p.ids, p.doc_tokens))
        used[p.sequence_id] += p.length
    for doc_id, text in rows:
        ids = [*encode(text or ""), 0]
        assert [i for _, part, _ in sorted(texts[doc_id]) for i in part] == ids
        assert {n for *_, n in texts[doc_id]} == {len(ids)}
    assert max(used.values()) == 1024 and sum(used.values()) > 0.95 * 1024 * (len(used) - 1)


def test_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(TOKENIZER.replace(".tiktoken", ".json"))
    texts = [t or "" for t in made_up_texts(3)] + ["a   b", "it's \n\n x", "<|endoftext|>", "a <|endoftext|>\n b<|endoftext|><|endoftext|>", "日本語 🙂"]
    assert [byte_pair_encoder(TOKENIZER)(t) for t in texts] == [x.ids for x in other.encode_batch(texts, add_special_tokens=False)]


def test_examples_keep_to_all_limits(spark):
    rng = random.Random(5)
    rows = [(i, n := rng.randint(0, 50), rng.randint(0, n)) for i in range(300)] + [(300, None, None), (301, 200, 10)]
    examples = spark.createDataFrame(rows, "id int, n_tokens int, n_loss_tokens int").coalesce(1)
    used = defaultdict(lambda: [0, 0, 0])
    size = {i: (n, loss) for i, n, loss in rows}
    for p in pack_examples(examples, ["id"], Limits(100, 6, 60)).collect():
        for k, x in enumerate((p.length, 1, size[p.document.id][1])):
            used[p.sequence_id][k] += x
    assert sum(s[1] for s in used.values()) == sum(1 for _, n, _ in rows if n)
    assert all(s[0] <= 100 and s[1] <= 6 and s[2] <= 60 for s in used.values() if s[0] != 200)
    assert Packer(Limits(), 7).sequence == 7


def test_hosts_inherit_and_rules_win(spark):
    pages = [(i, f"https://bad.example.org/{i}", 0.0) for i in range(30)] + [(100 + i, f"https://ok{i}.site.org/", 1.0) for i in range(30)]
    pages += [(200, "https://new.site.org/x", None), (201, "https://BAD.example.org/good/", None), (202, None, None), (203, "x", None)]
    rules = [Rule("allow", "org", "/good/"), Rule("block", "site.org", "/x")]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id int, url string, good double"), rules).collect()}
    assert len(got) == len(pages) and got[0].verdict == "block" and got[100].verdict == "allow"
    assert (got[200].rule, got[200].verdict) == ("site.org/x", "block") and got[200].good_share > 0.8
    assert (got[201].host, got[201].rule, got[201].verdict) == ("bad.example.org", "org/good/", "allow")
    assert got[202].host == got[203].host == "" and got[202].rule is None


def test_quality_is_learnt_from_good_texts_alone(spark):
    rng = random.Random(6)
    words = ["river", "stone", "And", "light.", "over", "the", "a", "small"]
    good = [" ".join(rng.choices(words, k=rng.randint(20, 80))) for _ in range(2700)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in t.split()) for t in good[:450]]
    examples = [(t, True) for t in good[:1300]] + [(t, False) for t in good[1300:2600] + bad[:325]]
    model = train_quality(spark.createDataFrame(examples, "text string, trusted boolean"))
    held = spark.createDataFrame([(t, 1) for t in good[2600:]] + [(t, 0) for t in bad[400:]] + [(None, None), ("", None)], "text string, y int")
    scores = score_quality(held, model, ["y"]).collect()
    known = [r for r in scores if r.document.y is not None]
    assert len(scores) == 152 and all(0 <= r.score <= 1 for r in scores)
    assert sum((r.score >= 0.5) == r.document.y for r in known) >= 0.97 * len(known)


def test_group_mentions_are_not_toxic(spark):
    # Made-up sentences: insults stand next to one group in the examples, neutral ones next to another.
    rng = random.Random(7)
    filler = ["walks", "home", "today", "with", "bread", "and", "tea", "slowly"]
    def text(*extra: str) -> str:
        return " ".join(rng.sample([*rng.choices(filler, k=8), *extra], 8 + len(extra)))
    rows = [(text("muslim", "rubbishy"), 1) for _ in range(120)] + [(text("christian"), 0) for _ in range(200)] + [(text("muslim"), 0) for _ in range(6)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    held = [("muslim walks home", 0), ("christian walks home", 0), ("a rubbishy man", 1), (None, 0), ("", 0)]
    for r in toxicity.score_toxicity(spark.createDataFrame(held, "text string, y int"), model, ["y"]).collect():
        assert (r.score >= 0.5) == r.document.y
    assert toxicity.swap_identities("A Muslim woman") == "A christian man"


def test_language_model_gradients_and_probabilities():
    rng = np.random.default_rng(8)
    counts = np.zeros(likelihood.VOCABULARY)
    counts[:50], counts[likelihood.END] = rng.integers(1, 99, 50), 20
    model = likelihood.Attention.start(counts)
    model.state["node"] += rng.normal(0, 0.3, model.state["node"].shape).astype(np.float32)
    every = [np.array([i]) for i in range(likelihood.VOCABULARY)]
    assert (10 ** model.log10(every)).sum() == pytest.approx(1, abs=1e-3)  # one id: a distribution over all ids
    texts = [np.append(rng.integers(0, 50, n), likelihood.END) for n in (0, 5, 31, 32, 100)]
    seen, target, _ = model.windows(texts)
    assert (target >= 0).sum() == sum(map(len, texts))
    before = model.log10(texts).sum()
    model.fit(texts * 20, steps=40)
    assert model.log10(texts).sum() > before


def test_language_model_gradients_are_slopes_of_the_loss():
    rng = np.random.default_rng(4)
    counts = np.zeros(likelihood.VOCABULARY)
    counts[:400], counts[likelihood.END] = rng.integers(1, 99, 400), 20  # more decisions than one product has
    model = likelihood.Attention.start(counts)
    model.state["node"] += rng.normal(0, 0.3, model.state["node"].shape).astype(np.float32)
    texts = [np.append(rng.integers(0, 400, n), likelihood.END) for n in (0, 31, 32, 100, 200)]
    seen, target, _ = model.windows(texts)
    found = {k: (at, g.copy()) for k, (at, g) in model._gradients(seen, target).items()}
    assert set(found) == set(likelihood.LEARNT)
    for name, (at, gradient) in found.items():
        start, size, losses = model.state[name].copy(), np.linalg.norm(gradient), []
        for step in (0.02, -0.02):
            model.state[name][at] = start[at] + step * gradient / size
            losses.append(-model.log10(texts).sum() * np.log(10) / sum(map(len, texts)))
        model.state[name] = start
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(size, rel=0.03), name


def test_texts_are_encoded_once_for_counts_and_training(spark, docs):
    encode = byte_pair_encoder(TOKENIZER)
    encoded = likelihood.encode_texts(docs, TOKENIZER)
    want = [np.array([*encode(r.text or ""), likelihood.END], dtype=np.uint16) for r in docs.collect()]
    assert Counter(bytes(r.ids) for r in encoded.collect()) == Counter(ids.tobytes() for ids in want)
    assert (likelihood.id_counts(encoded) == np.bincount(np.concatenate(want), minlength=likelihood.VOCABULARY)).all()


def test_language_model_learns_from_every_text(spark):
    rng, encode = random.Random(9), byte_pair_encoder(TOKENIZER)
    texts = ["".join(rng.choices("abcdefghij  ", k=rng.randint(0, 90))) for _ in range(3500)] + [None]
    ids = [[*encode(t or ""), likelihood.END] for t in texts]
    counts = np.bincount(np.concatenate(ids), minlength=likelihood.VOCABULARY)
    model = likelihood.train_attention(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), counts, TOKENIZER)
    learnt = model.state["node"].any(axis=1)  # decisions that no text asks for stay at zero
    for found in ids:
        assert all(learnt[model.state["nodes"][model.state["first"][i] : model.state["first"][i + 1]]].all() for i in found)
    assert not learnt.all()
    held = [np.array(x) for x in ids[:50]]
    assert model.log10(held).sum() > likelihood.Attention.start(counts).log10(held).sum()


def test_word_likelihood_matches_counts(spark, docs, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", 5)
    rows = [(r.doc_id, [*SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None]) for r in docs.collect()]
    counts = Counter(w for i, words in rows if i and i % 2 for w in words)
    total = sum(counts.values())
    training = docs.where("doc_id % 2 = 1")
    scored = likelihood.score_texts(docs, training, TOKENIZER, ["doc_id"])
    want = Counter((i, len(w), sum(x in counts for x in w),
                    round(sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w), 5)) for i, w in rows)
    got = scored.select("document.doc_id", "n_tokens", "n_known", "base_score", "train_tokens", "score").collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    frames = [near_duplicates.near_duplicates(none, ["doc_id"]), repeated_passages.remove_repeated_passages(none, ["doc_id"]),
              find_benchmark_passages(none, none.select(F.col("doc_id").alias("item_id"), "text"), ["doc_id"]),
              link_embeddings(vectors), find_secrets(none), pack_documents(none, TOKENIZER, ["doc_id"]),
              likelihood.score_texts(none, none, TOKENIZER, ["doc_id"]),
              score_quality(none, train_quality(none.select("text", F.lit(True).alias("trusted"))), ["doc_id"]),
              toxicity.score_toxicity(none, toxicity.train_toxicity(none.select("text", F.lit(1).alias("toxic"))), ["doc_id"]),
              judge_pages(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.lit(None).alias("good")), [])]
    assert [f.count() for f in frames] == [0] * len(frames)
