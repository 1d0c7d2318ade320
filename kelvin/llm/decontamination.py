"""Find benchmark passages in training text with an FM-index per shard of text.

A shard is a block of documents.  Its words become symbols, and an FM-index
over them (Burrows-Wheeler transform, wavelet matrix for ranks, sampled suffix
positions) answers for all phrases at once where they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import Hasher, letter_words, map_texts, text_buffers

#: Words in a benchmark phrase; an item with fewer words is one phrase.
PHRASE_WORDS = 13
#: Bytes of benchmark text that tasks hold at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 8_000_000


class WaveletMatrix:
    """Counts of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.bits = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]))
            self.zeros.append(len(one) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by prefix doubling."""
    n, step = len(text), 1
    _, rank = np.unique(text, return_inverse=True)
    while True:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, n), dtype=rank.dtype)])
        key = rank * np.int64(n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Full-text index over symbols from 1 to ``alphabet`` - 1."""

    def __init__(self, text: np.ndarray, alphabet: int, sample: int = 8):
        text = np.concatenate([text, [0]])
        order = suffix_order(text)
        last = text[order - 1]
        self.ranks = WaveletMatrix(last, alphabet)
        self.last = last
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.sampled = order % sample == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows of ``phrases``, padded on the right)."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, lengths[live] - back]
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.samples[self.sample_at[rows]] + steps


def phrase_table(items: list[str], texts: list[str]) -> dict:
    """Distinct phrases of benchmark items as symbols, and the items that have each; plain arrays for all tasks."""
    hasher = Hasher(letter_words())
    words = hasher.words(*text_buffers(pa.array(texts, pa.string())))
    hashes, owner = hasher.sequences(words, PHRASE_WORDS, short=True)
    _, first, phrase = np.unique(hashes, return_index=True, return_inverse=True)
    known = np.unique(words.hashes)
    per_item = np.bincount(owner, minlength=len(items))
    begin = words.first[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    lengths = np.minimum(words.counts[owner], PHRASE_WORDS)[first]
    place = np.arange(PHRASE_WORDS)
    padded = np.concatenate([np.searchsorted(known, words.hashes) + 2, np.zeros(PHRASE_WORDS, dtype=np.int64)])
    symbols = np.where(place < lengths[:, None], padded[begin[first][:, None] + place], 0)
    pairs = (symbols[:, :-1] * (len(known) + 2) + symbols[:, 1:])[place[1:] < lengths[:, None]]
    order = np.lexsort((owner, phrase))
    return {"items": items, "known": known, "symbols": symbols, "lengths": lengths, "pairs": np.unique(pairs),
            "owners": owner[order], "owner_at": np.searchsorted(phrase[order], np.arange(len(first) + 1))}


class Phrases:
    """Searches blocks of text for the phrases of a ``phrase_table``."""

    def __init__(self, table: dict):
        self.items, self.known, self.symbols = table["items"], table["known"], table["symbols"]
        self.lengths, self.pairs = table["lengths"], table["pairs"]
        self.owners, self.owner_at = table["owners"], table["owner_at"]

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in a block of word hashes: the position and phrase of each.

        Only stretches whose words and word pairs all occur in phrases, and that
        are as long as the shortest phrase, can hold one, so only they are indexed.
        """
        none = np.zeros(0, dtype=np.int64)
        if not len(self.lengths) or not len(words):
            return none, none
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        symbol = np.where(self.known[at] == words, at + 2, 0)
        linked = np.zeros(len(words), dtype=bool)
        if len(self.pairs):
            pair = symbol[:-1] * (len(self.known) + 2) + symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            linked[1:] = self.pairs[at] == pair
        linked[first[:-1][first[:-1] < len(words)]] = False
        stretch = np.cumsum(~linked) - 1
        keep = (symbol > 0) & (np.bincount(stretch)[stretch] >= self.lengths.min())
        where = np.flatnonzero(keep)
        if not len(where):
            return none, none
        new = stretch[where][1:] != stretch[where][:-1]
        slot = np.arange(len(where)) + np.concatenate([[0], np.cumsum(new)])
        text = np.ones(slot[-1] + 1, dtype=np.int64)  # 1 stands between stretches
        text[slot] = symbol[where]
        source = np.full(len(text), -1, dtype=np.int64)
        source[slot] = where
        index = FMIndex(text, len(self.known) + 2)
        low, high = index.search(self.symbols, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = low[phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
        return source[index.locate(rows)], phrase


def _field(rows: pa.RecordBatch, name: str) -> list:
    """Values of a carried column."""
    return rows.column(0).field(name).to_pylist()


def _merged(previous: list, begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Union of word spans, as few spans as possible in order."""
    spans: list[list[int]] = []
    for a, b in sorted([*previous, *zip(begin.tolist(), end.tolist(), strict=True)]):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


SPANS = "array<struct<start:bigint,end:bigint>>"
FOUND = f"n_words bigint, spans {SPANS}, items array<string>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, columns: list[str]) -> DataFrame:
    """Benchmark phrases in every document of ``docs`` (column ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as
    a-z.  A phrase is any ``PHRASE_WORDS`` consecutive words of an item of
    ``benchmark`` (``item_id``, ``text``), or the whole item if it has fewer.
    Returns one row per document: struct ``document`` with ``columns``,
    ``n_words``, ``spans`` (merged word ranges that phrases cover, end
    exclusive) and ``items`` (the items with phrases in it, as sorted strings).

    Null and empty texts have no words.  Items without id or words are left
    out; repeated items count once.  Documents are never shuffled.  The
    benchmark goes to all tasks in slices of about ``BENCHMARK_BYTES``, so a
    larger one takes more passes, not more memory.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    benchmark = benchmark.dropna()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // BENCHMARK_BYTES) + 1
    state = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("own"), "text",
                        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    for part in range(slices):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        phrases = phrase_table([r.item_id for r in rows], [r.text for r in rows])
        held = docs.sparkSession.sparkContext.broadcast(phrases)
        carried = ["own", *(["spans", "items"] if part else []), *(["text"] if part + 1 < slices else [])]
        found = _with_passages(state, held, carried)
        if part + 1 < slices:
            state = found.select("document.own", "document.text", "spans", "items")
    return found.select(F.col("document.own").alias("document"), "n_words", "spans", "items")


def _with_passages(state: DataFrame, held, carried: list[str]) -> DataFrame:
    """One pass over the texts with one slice of the benchmark, added to what earlier passes found."""
    def work():
        hasher, phrases = Hasher(letter_words()), Phrases(held.value)

        def step(data, offsets, rows):
            words = hasher.words(data, offsets)
            at, phrase = phrases.find(words.hashes, words.first)
            doc = np.searchsorted(words.first, at, "right") - 1
            order = np.argsort(doc, kind="stable")
            at, phrase, doc = at[order], phrase[order], doc[order]
            spans, items = [[] for _ in range(rows.num_rows)], [[] for _ in range(rows.num_rows)]
            if "spans" in carried:
                spans = [[(x["start"], x["end"]) for x in s] for s in _field(rows, "spans")]
                items = _field(rows, "items")
            hit, begin = np.unique(doc, return_index=True)
            for d, a, b in zip(hit.tolist(), begin, np.append(begin, len(doc))[1:], strict=True):
                start = at[a:b] - words.first[d]
                spans[d] = _merged(spans[d], start, start + phrases.lengths[phrase[a:b]])
                owners = {int(o) for p in np.unique(phrase[a:b])
                          for o in phrases.owners[phrases.owner_at[p] : phrases.owner_at[p + 1]]}
                items[d] = sorted({*items[d], *(phrases.items[o] for o in owners)})
            return [pa.array(words.counts),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(items, pa.list_(pa.string()))]

        return step

    return map_texts(state, carried, FOUND, work)
