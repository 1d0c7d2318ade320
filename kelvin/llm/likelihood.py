"""How likely texts are: by word counts of the corpus, and by a small language model.

The language model is one causal self-attention layer over subword ids, trained
in numpy by all tasks at once on all training texts.  The next id is found by
yes-or-no decisions along a Huffman tree over the ids, so the cost per id is its
code length and not the vocabulary.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import Hasher, blocks, expand_texts, lower_case, map_texts, white_space_words
from kelvin.llm.graph import cut, written
from kelvin.llm.packing import byte_pair_encoder

#: Subword ids of the vocabulary; the last one ends every text.
VOCABULARY = 50_257
END = VOCABULARY - 1
#: Positions scored at once, each seeing itself, the earlier ones and as many before them.
STRIDE = 32
WIDTH = 24
#: Frequent ids with input vectors of their own; the others share the rest of the SLOTS.
SLOTS = 8_192
#: Arrays of the model that training changes; the others follow from the counts.
LEARNT = ("embed", "near", "node", "query", "key", "value", "out", "skip")
#: Decisions nearest to the root, which most ids pass; one matrix product has them for all ids at once.
TOP = 128
FIRST_TOP = VOCABULARY - 1 - TOP
#: Rows of ids in one training step, and steps that small corpora are repeated for.
ROWS_AT_ONCE = 128
LEAST_STEPS = 800
#: Parts of the training texts; after each, the weights of all tasks are averaged.
ROUNDS = 8
#: Steps that a task makes in a round before the work is spread over more tasks.
TASK_STEPS = 100
#: Most words whose counts all tasks hold; the counts of rarer ones are joined.
COMMON_WORDS = 300_000
#: Stands for the end of a text among word hashes.
END_WORD = np.uint64(1)


def huffman(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Code of every id: inner nodes on its path and the turn at each (1 or -1), and log-odds of each node."""
    n = len(counts)
    heap = [(float(c) + 0.1, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parent, turn = np.zeros(2 * n - 1, dtype=np.int64), np.zeros(2 * n - 1, dtype=np.int8)
    odds = np.zeros(n - 1)
    for node in range(n, 2 * n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = node
        turn[left], turn[right] = 1, -1
        odds[node - n] = np.log(a / b)
        heapq.heappush(heap, (a + b, node))
    at, paths = np.arange(n), []
    while (at != 2 * n - 2).any():
        live = at != 2 * n - 2
        paths.append((np.where(live, parent[at] - n, -1), np.where(live, turn[at], 0)))
        at = np.where(live, parent[at], at)
    nodes, turns = (np.stack([p[k] for p in paths], axis=1) for k in (0, 1))
    kept = nodes >= 0
    return {"first": np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), "nodes": nodes[kept],
            "turns": turns[kept].astype(np.float32), "odds": odds.astype(np.float32)}


class Attention:
    """The language model.  ``state`` holds plain arrays only, so that it can go to all tasks."""

    def __init__(self, state: dict[str, np.ndarray]):
        self.state = state
        distance = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)
        self.distance = np.clip(distance, 0, 2 * STRIDE - 1)
        self.later = distance < 0
        self.size = np.append(np.diff(state["first"]), 0)  # the last one is for -1, no id
        self.step, self.moments, self.rooms = 0, {}, {}

    def _room(self, name: str, *shape: int) -> np.ndarray:
        """An array to write to, whose memory is used again by the next call with this name: new memory costs more than the sums."""
        size = math.prod(shape)
        if name not in self.rooms or self.rooms[name].size < size:
            self.rooms[name] = np.empty(size, dtype=np.float32)
        return self.rooms[name][:size].reshape(shape)

    def _row_sums(self, index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct numbers in ``index`` (below 2**16, which sort fast) and the sum of the rows of ``values`` at each."""
        order = np.argsort(index.astype(np.uint16), kind="stable")
        index = index[order]
        first = np.flatnonzero(np.diff(index, prepend=-1))
        values = values.take(order, axis=0, out=self._room("sorted", *values.shape), mode="clip")
        return index[first], np.add.reduceat(values, first) if len(first) else values

    @classmethod
    def start(cls, counts: np.ndarray) -> Attention:
        rng = np.random.default_rng(5)
        rank = np.empty(VOCABULARY, dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(VOCABULARY)
        own = SLOTS - SLOTS // 8
        slot = np.where(rank < own, rank, own + rank % (SLOTS - own - 1))
        state = {"slot": slot, **huffman(counts), "embed": rng.normal(0, 0.3, (SLOTS, WIDTH)),
                 "near": np.linspace(0, -3, 2 * STRIDE), "node": np.zeros((VOCABULARY - 1, WIDTH))}
        state |= {k: rng.normal(0, WIDTH**-0.5, (WIDTH, WIDTH)) for k in ("query", "key", "value", "out", "skip")}
        return cls({k: v.astype(np.float32) if v.dtype == np.float64 else v for k, v in state.items()})

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of the ids seen (rows of 2 * STRIDE), ids to predict (rows of STRIDE, -1 for none), and text of each row."""
        rows = np.array([-(-len(t) // STRIDE) for t in texts])
        seen = np.full((rows.sum() + len(texts)) * STRIDE, -1, dtype=np.int64)
        target = seen.copy()
        block = 0
        for text, n in zip(texts, rows.tolist(), strict=True):
            begin = (block + 1) * STRIDE  # the blank block before it ends the sight of its first row
            target[begin : begin + len(text)] = text
            seen[begin] = SLOTS - 1
            seen[begin + 1 : begin + len(text)] = self.state["slot"][text[:-1]]
            block += n + 1
        seen, target = seen.reshape(-1, STRIDE), target.reshape(-1, STRIDE)
        scored = np.delete(np.arange(len(seen)), np.cumsum(rows + 1) - rows - 1)
        return np.concatenate([seen[scored - 1], seen[scored]], axis=1), target[scored], np.repeat(np.arange(len(texts)), rows)

    def forward(self, seen: np.ndarray) -> dict[str, np.ndarray]:
        """Hidden vectors of the last STRIDE positions of each row, with what the gradients need."""
        s, n, room = self.state, len(seen), self._room
        x = s["embed"].take(seen, axis=0, out=room("x", n, 2 * STRIDE, WIDTH), mode="clip")
        late = room("late", n * STRIDE, WIDTH)
        late.reshape(n, STRIDE, WIDTH)[:] = x[:, STRIDE:]
        # Keys and values are only met in products, so their matrices are multiplied with the next ones and not with every x.
        match, result = s["query"] @ s["key"].T * np.float32(WIDTH**-0.5), s["value"] @ s["out"]
        query = np.matmul(late, match, out=room("query", n * STRIDE, WIDTH))
        weight = np.matmul(query.reshape(n, STRIDE, WIDTH), x.transpose(0, 2, 1), out=room("weight", n, STRIDE, 2 * STRIDE))
        weight += np.where(self.later, np.float32(-1e9), s["near"][self.distance])
        blank = np.flatnonzero(seen.min(axis=1) < 0)
        weight[blank] += np.where(seen[blank] < 0, np.float32(-1e9), np.float32(0))[:, None, :]
        weight -= weight.max(axis=2, keepdims=True)
        np.exp(weight, out=weight)
        weight /= weight.sum(axis=2, keepdims=True)
        mixed = np.matmul(weight, x, out=room("mixed", n, STRIDE, WIDTH)).reshape(-1, WIDTH)
        hidden = np.matmul(mixed, result, out=room("hidden", n * STRIDE, WIDTH))
        hidden += np.matmul(late, s["skip"], out=room("skipped", n * STRIDE, WIDTH))
        return {"x": x, "late": late, "match": match, "result": result, "query": query, "weight": weight, "mixed": mixed,
                "hidden": np.tanh(hidden, out=hidden)}

    def decisions(self, ids: np.ndarray, hidden: np.ndarray) -> dict[str, np.ndarray]:
        """Decisions on the paths of ``ids`` (-1 has none): position of the id, node, turn, and margin in favour of the turn.

        ``cell`` is the place of a decision in ``grid``, which has a row for each
        id and one for decisions not among the TOP; ``rare`` numbers the latter,
        whose vectors come along.
        """
        size, s = self.size[ids], self.state
        row = np.repeat(np.arange(len(ids)), size)
        at = np.repeat(s["first"][ids] - np.cumsum(size) + size, size) + np.arange(len(row))
        node, turn = s["nodes"].take(at), s["turns"].take(at)
        grid = self._room("grid", len(ids) + 1, TOP)
        np.matmul(hidden, s["node"][FIRST_TOP:].T, out=grid[:-1])
        rare = np.flatnonzero(node < FIRST_TOP)
        cell = row * TOP + (node - FIRST_TOP)
        cell[rare] = len(ids) * TOP
        margin = grid.ravel().take(cell)
        rare_hidden = hidden.take(row[rare], axis=0, out=self._room("rare_hidden", len(rare), WIDTH), mode="clip")
        rare_node = s["node"].take(node[rare], axis=0, out=self._room("rare_node", len(rare), WIDTH), mode="clip")
        margin[rare] = np.einsum("nd,nd->n", rare_hidden, rare_node)
        margin += s["odds"].take(node)
        return {"row": row, "node": node, "turn": turn, "margin": turn * margin, "grid": grid, "cell": cell, "rare": rare,
                "rare_hidden": rare_hidden, "rare_node": rare_node}

    def log10(self, texts: list[np.ndarray], rows_at_once: int = ROWS_AT_ONCE) -> np.ndarray:
        """log10 of the probability of each text; overlapping windows score every id once."""
        seen, target, text = self.windows(texts)
        total = np.zeros(len(texts))
        for a in range(0, len(seen), rows_at_once):
            hidden = self.forward(seen[a : a + rows_at_once])["hidden"]
            d = self.decisions(target[a : a + rows_at_once].ravel(), hidden)
            loss = np.log1p(np.exp(-np.abs(d["margin"]))) - np.minimum(d["margin"], 0)
            loss = np.bincount(d["row"], loss, minlength=len(hidden)).reshape(-1, STRIDE).sum(axis=1)
            total -= np.bincount(text[a : a + rows_at_once], loss, minlength=len(texts))
        return total / np.log(10)

    def fit(self, texts: list[np.ndarray], steps: int = 0, rate: float = 0.03) -> int:
        """Minimise the log loss of the next id with Adam; returns the number of rows learnt from.

        Every row is used once, in random order, and all again until there were
        about ``steps`` steps.  Further calls go on with the same moments.
        """
        seen, target, _ = self.windows(texts)
        rng = np.random.default_rng(3)
        order = np.concatenate([rng.permutation(len(seen)) for _ in range(max(1, -(-steps * ROWS_AT_ONCE // len(seen))))])
        for chosen in np.array_split(order, -(-len(order) // ROWS_AT_ONCE)):
            self.step += 1
            for k, (at, g) in self._gradients(seen[chosen], target[chosen]).items():
                moments = self.moments.setdefault(k, (np.zeros_like(self.state[k]), np.zeros_like(self.state[k])))
                first, second = moments[0][at] * 0.9 + 0.1 * g, moments[1][at] * 0.99 + 0.01 * g * g
                moments[0][at], moments[1][at] = first, second
                self.state[k][at] -= rate * (first / (1 - 0.9**self.step)) / (np.sqrt(second / (1 - 0.99**self.step)) + 1e-6)
        return len(order)

    def _gradients(self, seen: np.ndarray, target: np.ndarray) -> dict[str, tuple]:
        """Rows with a gradient, and their gradients, for each array that training changes."""
        s, f, n, room = self.state, self.forward(seen), len(seen), self._room
        hidden, late, mixed, x = f["hidden"], f["late"], f["mixed"], f["x"]
        d = self.decisions(target.ravel(), hidden)
        grid, rare = d["grid"], d["rare"]
        slope = d["turn"] * (np.tanh(d["margin"] * np.float32(0.5)) - 1) * np.float32(0.5 / max((target >= 0).sum(), 1))
        grid.fill(0)
        grid.ravel()[d["cell"]] = slope
        d_hidden = np.matmul(grid[:-1], s["node"][FIRST_TOP:], out=room("d_hidden", n * STRIDE, WIDTH))
        row, slope = d["row"][rare], slope[rare, None]
        if len(rare):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            d_hidden[row[first]] += np.add.reduceat(np.multiply(d["rare_node"], slope, out=d["rare_node"]), first)
        nodes, d_nodes = self._row_sums(d["node"][rare], np.multiply(d["rare_hidden"], slope, out=d["rare_hidden"]))
        back = d_hidden
        back *= 1 - hidden * hidden
        d_mixed = np.matmul(back, f["result"].T, out=room("d_mixed", n * STRIDE, WIDTH))
        own = d_mixed.reshape(n, STRIDE, WIDTH)
        d_score = np.matmul(own, x.transpose(0, 2, 1), out=room("d_score", n, STRIDE, 2 * STRIDE))
        d_score -= np.einsum("nd,nd->n", d_mixed, mixed).reshape(n, STRIDE, 1)
        d_score *= f["weight"]
        d_query = np.matmul(d_score, x, out=room("d_query", n, STRIDE, WIDTH)).reshape(-1, WIDTH)
        d_x = np.matmul(f["weight"].transpose(0, 2, 1), own, out=room("d_x", n, 2 * STRIDE, WIDTH))
        d_x += np.matmul(d_score.transpose(0, 2, 1), f["query"].reshape(own.shape), out=room("d_key", n, 2 * STRIDE, WIDTH))
        d_x[:, STRIDE:] += (d_query @ f["match"].T + back @ s["skip"].T).reshape(own.shape)
        near = np.bincount(self.distance.ravel(), np.where(self.later, 0, d_score.sum(axis=0)).ravel(), minlength=2 * STRIDE)
        slots, d_slots = self._row_sums(seen.ravel() + 1, d_x.reshape(-1, WIDTH))
        used = slots > 0  # 0 stands for a blank
        top = np.flatnonzero(np.bincount(d["node"], minlength=VOCABULARY - 1)[FIRST_TOP:])
        d_match, d_result = late.T @ d_query * np.float32(WIDTH**-0.5), mixed.T @ back
        dense = {"near": near.astype(np.float32), "query": d_match @ s["key"], "key": d_match.T @ s["query"],
                 "value": d_result @ s["out"].T, "out": s["value"].T @ d_result, "skip": late.T @ back}
        return {"embed": (slots[used] - 1, d_slots[used]),
                "node": (np.append(nodes, top + FIRST_TOP), np.concatenate([d_nodes, (grid[:-1].T @ hidden)[top]])),
                **{k: (slice(None), g) for k, g in dense.items()}}


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) occurs in the texts of ``docs``; every text has one end."""
    def work():
        hasher = Hasher(lower_case(white_space_words()))

        def step(data, offsets, rows):
            words, n = np.unique(hasher.words(data, offsets).hashes, return_counts=True)
            key = np.append(words.view(np.int64), END_WORD.astype(np.int64))
            return np.zeros(len(key), dtype=np.int64), [key, np.append(n, rows.num_rows)]

        return step

    return expand_texts(docs, [], "key bigint, n bigint", work).groupBy("key").agg(F.sum("n").alias("n"))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The subword ids of every text of ``docs``, two bytes each, and its ``part`` of the ROUNDS, by a hash of its row."""
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(ROUNDS))

    def work():
        encode = byte_pair_encoder(tokenizer)

        def step(data, offsets, rows):
            return [pa.array([np.array([*encode(bytes(data[a:b]).decode()), END], dtype=np.uint16).tobytes()
                              for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())]

        return step

    texts = docs.select(part.alias("part"), F.col("text"))
    return written(map_texts(texts, ["part"], "ids binary", work).select("document.part", "ids"))


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each subword id occurs in the texts that ``encode_texts`` returned."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(VOCABULARY, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                n += np.bincount(np.frombuffer(ids.as_py(), np.uint16), minlength=VOCABULARY)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["id", "n"])

    counts = np.zeros(VOCABULARY)
    for row in encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def train_attention(training: DataFrame, counts: np.ndarray, tokenizer: str) -> Attention:
    """The language model, trained on every text of ``training``; ``counts`` has those of all its subword ids."""
    return train_on_ids(encode_texts(training, tokenizer), counts)


def train_on_ids(encoded: DataFrame, counts: np.ndarray) -> Attention:
    """The language model, trained on every text that ``encode_texts`` returned; ``counts`` are its ``id_counts``.

    The texts are dealt to ``ROUNDS`` parts.  In each round the tasks start from
    the same weights, learn from their own texts of one part, and the mean of
    their weights, by rows learnt from, starts the next round.  So the number of
    steps grows with the texts, and no text leaves its task.  Tasks send only
    the weights that the ids in ``counts`` can change.
    """
    context, model = encoded.sparkSession.sparkContext, Attention.start(counts)
    rows = max(1, int(counts.sum()) // STRIDE)
    passes = max(1, math.ceil(LEAST_STEPS * ROWS_AT_ONCE / rows))
    tasks = max(1, rows * passes // (ROUNDS * ROWS_AT_ONCE * TASK_STEPS))
    changed = dict.fromkeys(LEARNT, slice(None))
    changed["node"] = np.unique(model.state["nodes"][np.repeat(counts > 0, model.size[:-1])])
    changed["embed"] = np.unique(np.append(model.state["slot"][counts > 0], SLOTS - 1))
    fixed = context.broadcast({k: v for k, v in model.state.items() if k not in LEARNT})

    def mean(a: tuple, b: tuple) -> tuple:
        n = a[1] + b[1]
        return (a[0] + (b[0] - a[0]) * (b[1] / n), n) if b[1] else a

    for turn in range(ROUNDS):
        weights = context.broadcast({k: model.state[k] for k in LEARNT})
        rate = 0.03 * min(1.0, 2 - 2 * (turn + 0.5) / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n = Attention(fixed.value | {k: v.copy() for k, v in weights.value.items()}), 0
            for batch in batches:
                for rows, _, _ in blocks(batch, lambda b: b.column(0).view(pa.string())):
                    ids = [np.frombuffer(t, np.uint16).astype(np.int64) for t in rows.column(0).to_pylist()]
                    steps = passes * sum(-(-len(t) // STRIDE) for t in ids) // ROWS_AT_ONCE
                    n += own.fit(ids, steps, rate)
            if n:
                learnt = np.concatenate([own.state[k][changed[k]].ravel() for k in LEARNT])
                yield pa.RecordBatch.from_arrays([pa.array([learnt.tobytes()]), pa.array([n])], ["learnt", "n"])

        found = encoded.where(F.col("part") == turn).select("ids").coalesce(tasks).mapInArrow(learn, "learnt binary, n bigint").rdd
        depth = max(2, math.ceil(math.log(max(found.getNumPartitions(), 2), 8)))
        learnt, n = found.map(lambda r: (np.frombuffer(r.learnt, np.float32), r.n)).treeAggregate((np.float32(0), 0), mean, mean, depth)
        if n:
            ends = np.cumsum([model.state[k][changed[k]].size for k in LEARNT])[:-1]
            for k, new in zip(LEARNT, np.split(learnt, ends), strict=True):
                model.state[k][changed[k]] = new.reshape(model.state[k][changed[k]].shape)
        weights.destroy()
    return model


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str, columns: list[str]) -> DataFrame:
    """Likelihood of every whole text of ``docs``, learnt from all texts of ``training``.

    Returns struct ``document`` with ``columns``, ``n_tokens`` (words in lower case and one end),
    ``n_known`` (of those that training has), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts) and ``score`` (log10 probability
    of the text by the language model).

    A null or empty text is just its end.  Common words are looked up in a table
    of at most about ``COMMON_WORDS`` rows; all others are joined with the counts.
    """
    context = docs.sparkSession.sparkContext
    words = cut(word_counts(training))
    total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = total.tokens or 0, total.distinct
    least, held = 1, 0
    for n, times in sorted(words.groupBy("n").count().collect(), reverse=True):
        held += times
        if held > COMMON_WORDS:
            least = n + 1
            break
    common = words.where(F.col("n") >= least).toArrow().sort_by("key")
    table = context.broadcast([common.column(c).to_numpy() for c in ("key", "n")])

    encoded = encode_texts(training, tokenizer)
    state = context.broadcast(train_on_ids(encoded, id_counts(encoded)).state)

    def work():
        hasher, encode, scorer = Hasher(lower_case(white_space_words())), byte_pair_encoder(tokenizer), Attention(state.value)
        key, n = table.value

        def step(data, offsets, rows):
            found = hasher.words(data, offsets)
            doc = np.repeat(np.arange(rows.num_rows), found.counts)
            word = np.concatenate([found.hashes.view(np.int64), np.full(rows.num_rows, END_WORD.astype(np.int64))])
            doc = np.concatenate([doc, np.arange(rows.num_rows)])
            at = np.minimum(np.searchsorted(key, word), max(len(key) - 1, 0))
            known = key[at] == word if len(key) else np.zeros(len(word), dtype=bool)
            log = np.bincount(doc[known], np.log10(n[at[known]] + 0.1), minlength=rows.num_rows)
            order = np.argsort(doc[~known], kind="stable")
            borders = np.searchsorted(doc[~known][order], np.arange(rows.num_rows + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(borders, pa.array(word[~known][order]))
            ids = [np.array([*encode(bytes(data[a:b]).decode()), END])
                   for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return [found.counts + 1, np.bincount(doc[known], minlength=rows.num_rows), log, rare, scorer.log10(ids)]

        return step

    added = "n_tokens bigint, common bigint, common_log double, rare array<bigint>, score double"
    scored = cut(map_texts(docs, columns, added, work).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log"))
    unit = np.log10(tokens + 0.1 * (distinct + 1))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "document", "n_tokens", (F.col("common") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", zero) - F.col("n_tokens") * float(unit)).alias("base_score"), "score")
