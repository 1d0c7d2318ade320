"""Near-duplicate embeddings by int8 products with exact error bounds.

Vectors are compared in tiles as int8 numbers.  Each vector's own quantisation
error bounds how far a product can be off, so only pairs that may lie on either
side of the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.graph import components, cut, local_roots

MIN_COSINE = 0.98
#: Vectors that are multiplied with as many others at once.
TILE = 1024
#: A label's vectors are dealt into at most this many parts, unless a part would exceed MOST_PART vectors.
PARTS, MOST_PART = 64, 131_072


class Quantised:
    """Unit vectors as int8 numbers with a scale, and the exact length of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow or vanish
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.exact - codes * self.scale[:, None], axis=1) + 1e-12
        self.codes = codes.astype(np.float32)  # int8 values; their products and sums are exact in this type

    def links(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i in a, j in b) with a cosine of at least MIN_COSINE, as positions in all vectors."""
        product = np.zeros((a.stop - a.start, b.stop - b.start))
        for d in range(0, self.codes.shape[1], 1024):
            product += self.codes[a, d : d + 1024] @ self.codes[b, d : d + 1024].T
        product *= self.scale[a, None] * self.scale[None, b]
        one, two = self.error[a, None], self.error[None, b]
        bound = one * (1 + two) + two * (1 + one) + one * two
        i, j = np.nonzero(product + bound >= MIN_COSINE)
        sure = (product - bound)[i, j] >= MIN_COSINE
        i, j = i + a.start, j + b.start
        open_ = np.flatnonzero(~sure)
        for part in np.array_split(open_, len(open_) // 100_000 + 1):
            sure[part] = np.einsum("nd,nd->n", self.exact[i[part]], self.exact[j[part]]) >= MIN_COSINE
        return i[sure], j[sure]


def _tile_links(table: pa.Table) -> pa.Table:
    """Links within one part of a label's vectors, or between two parts: per vector their number and a link."""
    table = table.combine_chunks().sort_by([("own", "ascending"), ("node", "ascending")])
    node, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
    n = len(node)
    vectors = Quantised(np.array(table.column("embedding").combine_chunks().flatten(), dtype=np.float64).reshape(n, -1))
    same = table.column("tile")[0].as_py() == table.column("other")[0].as_py()
    middle = n if same else int(np.searchsorted(own, own[-1]))
    if not same and own[0] == own[-1]:
        middle = n  # the other part is empty
    count, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for a in range(0, middle, TILE):
        for b in range(a if same else middle, n, TILE):
            i, j = vectors.links(slice(a, min(a + TILE, middle)), slice(b, min(b + TILE, n)))
            if same:
                i, j = i[i < j], j[i < j]
            count += np.bincount(i, copies[j], minlength=n).astype(np.int64)
            count += np.bincount(j, copies[i], minlength=n).astype(np.int64)
            moved = np.flatnonzero(root != np.arange(n))
            root = local_roots(n, np.concatenate([moved, i]), np.concatenate([root[moved], j]))
    linked = count > 0
    return pa.table({"a": node[linked], "b": node[root[linked]], "n": count[linked]})


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least 0.98.

    ``vectors`` has ``vec_id`` (integer), ``embedding`` (array of numbers) and
    ``label``.  Returns one row per row of ``vectors``: ``vec_id``, ``n_links``
    (other rows linked to it directly), ``component_id`` (smallest vec_id it
    reaches over links, or its own) and ``kept`` (it has that id).

    Equal vectors are one node with a weight, so many copies cost no more than
    one.  Vectors that are null, empty, zero or not finite everywhere, or have no
    label, link with nothing; neither do vectors of different lengths.  The
    arithmetic grows with the square of the distinct vectors of a label; no pair
    leaves a task, only counts and one link per vector.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.withColumn("usable", F.coalesce(usable, F.lit(False)))
    nodes = cut(rows.where("usable").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()))

    kind = ["label", "dimensions"]
    sized = nodes.withColumn("dimensions", F.size("embedding"))
    part = F.greatest(F.lit(TILE), F.least(F.lit(MOST_PART), F.ceil(F.count("*") / PARTS)))
    parts = sized.groupBy(*kind).agg(F.ceil(F.count("*") / part).alias("parts"))
    dealt = sized.join(parts, kind).withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
    tiled = (dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .select(*kind, "node", "copies", "embedding", "own", F.least("own", "with").alias("tile"),
                     F.greatest("own", "with").alias("other")))
    links = cut(tiled.groupBy(*kind, "tile", "other").applyInArrow(_tile_links, "a bigint, b bigint, n bigint"))

    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    classes = (nodes.join(degrees, "node", "left").join(components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(firsts, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    matched = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return matched.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
