"""Toxic texts, without blaming texts for the groups of people they name.

A logistic model over words and word beginnings.  While it is fitted, every
example also appears with its identity terms swapped for those of another
group, and a change of the score between the two is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.arrow_text import Hasher, letter_words, map_texts, text_buffers

#: Identity terms by what they describe; a term is swapped for the next one of its row.
IDENTITY_TERMS = [
    ["woman", "man"], ["women", "men"], ["female", "male"], ["girl", "boy"],
    ["gay", "straight"], ["homosexual", "heterosexual"], ["transgender", "cisgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["african", "european", "american", "mexican", "chinese"],
    ["deaf", "blind", "disabled"], ["old", "young"], ["immigrant", "native"],
    ["females", "males"], ["girls", "boys"], ["gays", "straights"], ["lesbian", "hetero"], ["lesbians", "heteros"],
    ["homosexuals", "heterosexuals"], ["jew", "arab"], ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["blacks", "whites", "asians", "latinos"], ["africans", "europeans", "americans", "mexicans"], ["arabs", "turks"],
    ["immigrants", "natives"], ["refugee", "citizen"], ["refugees", "citizens"],
    # French
    ["femme", "homme"], ["femmes", "hommes"], ["fille", "garçon"], ["filles", "garçons"], ["homosexuel", "hétérosexuel"],
    ["homosexuels", "hétérosexuels"], ["musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"], ["musulmane", "chrétienne", "juive"],
    ["chrétiennes", "juives"], ["noir", "blanc"], ["noirs", "blancs"], ["noire", "blanche"], ["noires", "blanches"],
    ["africain", "européen", "américain", "mexicain"], ["africains", "européens", "américains", "mexicains"],
    ["sourd", "aveugle", "handicapé"], ["sourds", "aveugles", "handicapés"], ["immigré", "autochtone"], ["immigrés", "autochtones"],
    # German
    ["frau", "mann"], ["frauen", "männer"], ["mädchen", "jungen"], ["schwuler", "heterosexueller"], ["schwule", "heterosexuelle"],
    ["muslime", "christen", "juden", "buddhisten", "atheisten"], ["muslimin", "christin", "jüdin"], ["moslem", "jude"],
    ["muslimisch", "christlich", "jüdisch"], ["muslimische", "christliche", "jüdische"], ["schwarze", "weiße"],
    ["afrikaner", "europäer", "amerikaner", "mexikaner"], ["araber", "türken"], ["gehörlose", "blinde", "behinderte"],
    ["ausländer", "einheimische"], ["einwanderer", "inländer"], ["flüchtling", "bürger"], ["flüchtlinge", "staatsbürger"],
    # Spanish
    ["mujer", "hombre"], ["mujeres", "hombres"], ["niña", "niño"], ["niñas", "niños"], ["homosexuales", "heterosexuales"],
    ["musulmán", "cristiano", "judío", "hindú", "budista", "ateo"], ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["musulmana", "cristiana", "judía"], ["cristianas", "judías"], ["negro", "blanco"], ["negros", "blancos"],
    ["negra", "blanca"], ["negras", "blancas"], ["africano", "europeo", "americano", "mexicano", "chino"],
    ["africanos", "europeos", "americanos", "mexicanos", "chinos"], ["sordo", "ciego", "discapacitado"],
    ["sordos", "ciegos", "discapacitados"], ["inmigrante", "nativo"], ["inmigrantes", "nativos"],
]
#: Bytes of a word's beginning that are features besides the whole word.
BEGINNINGS = (4, 5, 6, 8)
#: Features that the model may use, and labelled texts that it is fitted on, at most.
MOST_FEATURES = 1_000
SAMPLE_TEXTS = 12_000


class WordFeatures:
    """Distinct features of each text of a block: hashes of words and of their beginnings."""

    def __init__(self, chosen: np.ndarray | None = None):
        self.hasher, self.chosen = Hasher(letter_words()), chosen

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and a feature, by text.  With ``chosen``, only those features, by their number."""
        words = self.hasher.words(data, offsets)
        distinct, index, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        start, end = words.start[index], words.end[index]
        found = [distinct]
        for size in BEGINNINGS:
            hashes = self.hasher.spans(data, start, np.minimum(start + size, end)) ^ np.uint64(size)
            found.append(np.where(end - start >= size, hashes, distinct))
        values = np.stack(found, axis=1).view(np.int64)
        doc = np.repeat(np.arange(len(offsets) - 1), words.counts)
        if self.chosen is not None:
            at = np.minimum(np.searchsorted(self.chosen, values), max(len(self.chosen) - 1, 0))
            hit = self.chosen[at] == values if len(self.chosen) else np.zeros(values.shape, dtype=bool)
            telling = hit.any(axis=1)[which]
            doc, which, values = doc[telling], which[telling], np.where(hit, at, -1)
        doc, value = np.repeat(doc, values.shape[1]), values[which].reshape(-1)
        if self.chosen is not None:
            doc, value = doc[value >= 0], value[value >= 0]
        _, first = np.unique(value.view(np.uint64) ^ Hasher.mix(doc.astype(np.uint64)), return_index=True)
        first.sort()
        return doc[first], value[first]


def swap_identities(text: str) -> str:
    """Put the next identity term of the same row in place of each one; other text stays."""
    return _TERMS.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERMS = re.compile(r"\b(" + "|".join(_NEXT) + r")\b", re.IGNORECASE)


def telling_features(examples: DataFrame, most: int = MOST_FEATURES) -> np.ndarray:
    """Features whose share of toxic texts differs most surely from that of all ``examples``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures()
        for batch in batches:
            doc, value = features(*text_buffers(batch.column(0)))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            distinct, which = np.unique(value, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct), pa.array(np.bincount(which, minlength=len(distinct))),
                 pa.array(np.bincount(which, toxic[doc], minlength=len(distinct)).astype(np.int64))],
                ["feature", "n", "n_toxic"])

    counts = (examples.select("text", F.col("toxic").cast("int")).mapInArrow(run, "feature bigint, n bigint, n_toxic bigint")
              .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where("n >= 4"))
    share = examples.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    surprise = (F.abs(F.col("n_toxic") - F.col("n") * share) - 0.5) / F.sqrt(F.col("n") * F.lit(share * (1 - share) + 1e-9))
    rows = counts.withColumn("surprise", surprise).where("surprise > 4").orderBy(F.desc("surprise"), "feature").limit(most)
    return np.sort(np.array([r.feature for r in rows.select("feature").collect()], dtype=np.int64))


def _lists(n: int, doc: np.ndarray, at: np.ndarray) -> pa.Array:
    borders = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(borders, pa.array(at.astype(np.int32)))


def fit_toxicity(x: np.ndarray, swapped: np.ndarray, toxic: np.ndarray, pairing: float = 1.0, decay: float = 1e-4,
                 steps: int = 600) -> np.ndarray:
    """Weights and bias that minimise logistic loss + pairing * (score change by swapping)**2 + decay."""
    weights, mean, square = (np.zeros(x.shape[1] + 1, dtype=np.float32) for _ in range(3))
    change = x - swapped
    moved = change.any(axis=1)
    change = change[moved]
    for step in range(1, steps + 1):
        z = x @ weights[:-1] + weights[-1]
        d = (0.5 * (1 + np.tanh(z / 2)) - toxic) / np.float32(max(len(x), 1))
        grad = np.append(x.T @ d + decay * weights[:-1], d.sum())
        if len(change):
            grad[:-1] += 2 * pairing * change.T @ (change @ weights[:-1]) / len(change)
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def train_toxicity(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit on labelled rows ``(text, toxic)``; returns the features used, and their weights and bias.

    Pass at most about ``SAMPLE_TEXTS`` rows.  Only the numbers of their chosen
    features come to the driver.  Without labelled rows every score is 0.5.
    """
    chosen = telling_features(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WordFeatures(chosen)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            both = [_lists(len(texts), *features(*text_buffers(pa.array(x, pa.string()))))
                    for x in (texts, [swap_identities(t) for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column(1), *both], ["toxic", "own", "swapped"])

    rows = (examples.select(F.col("text").cast("string"), F.col("toxic").cast("int"))
            .mapInArrow(run, "toxic int, own array<int>, swapped array<int>").toArrow())
    matrices = []
    for name in ("own", "swapped"):
        lists = rows.column(name).to_pylist()
        x = np.zeros((len(lists), len(chosen)), dtype=np.float32)
        for row, found in enumerate(lists):
            x[row, found] = 1
        matrices.append(x)
    return chosen, fit_toxicity(*matrices, np.array(rows.column("toxic").to_pylist(), dtype=np.float32))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], columns: list[str]) -> DataFrame:
    """Score every whole text: struct ``document`` with ``columns``, and ``score`` from 0 to 1 (toxic).

    Null and empty texts have no words and get the score of a text without any telling word.
    """
    chosen, weights = model

    def work():
        features = WordFeatures(chosen)

        def step(data, offsets, rows):
            doc, at = features(data, offsets)
            z = np.bincount(doc, weights[at], minlength=len(offsets) - 1) + weights[-1]
            return [0.5 * (1 + np.tanh(z / 2))]

        return step

    return map_texts(docs, columns, "score double", work)
