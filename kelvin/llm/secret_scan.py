"""Find secrets in texts: known shapes, and strings too random to be words.

Everything is built from SQL functions, so it runs inside the JVM.  Spans are
counted in characters (code points), end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGNED_CHARACTERS = 6

#: Never part of a key: words between separators, and parts that say that they are examples.
HARMLESS = r"(?:[A-Z]?[a-z]{2,}|[A-Z]{3,})(?![A-Za-z0-9])|[A-Za-z0-9]*(?i:example|placeholder|xxxx|lorem)"
PART = rf"(?!{HARMLESS})[A-Za-z0-9]++"
#: Sums of public files, taken whole.
CHECKSUM = r"sha(?:256|384|512)-[A-Za-z0-9+/]++={0,2}"
#: A candidate for the entropy test: parts of a long run of the characters that keys are written in, with padding.
CANDIDATE = rf"(?<![A-Za-z0-9])(?=[A-Za-z0-9+/_-]{{20}})(?:{CHECKSUM}|{PART}(?:[+/_-]++{PART})*+(?:[+/_-]*+={{0,2}}+(?![A-Za-z0-9]))?)"
WINDOW = 20
#: A longer candidate is searched in pieces of so many characters, each of which repeats the end of the one before.
PIECE = 200
#: Bits per character that a window of each character class must reach.  About 99% of the random
#: strings of letters and digits do, in both cases, in lower case, and in the upper case of base32.
HEX_BITS = 3.0
MIXED_BITS = 3.64
LOWER_BITS = 3.4
UPPER_BITS = 3.34

SPAN = "struct<start:bigint,end:bigint,kind:int>"


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of the matches of ``pattern`` that ``keep`` accepts.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.lit(True) if keep is None else keep(pair["match"])
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(pieces.alias("piece"), matches.alias("match"))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    found = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= ASSIGNED_CHARACTERS


def _occurrences(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for none."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def highest_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Characters are found by counting from the start of a string, so a long one is
    cut into pieces that overlap by all but one character of a window.
    """
    step = PIECE - window + 1
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(candidate) - window + 1), F.lit(step))
    pieces = F.transform(starts, lambda at: F.substring(candidate, at, F.lit(PIECE)))
    return F.array_max(F.transform(pieces, lambda piece: _entropy_of_piece(piece, window)))


def _entropy_of_piece(candidate: Column, window: int) -> Column:
    """``highest_entropy`` of a string that isn't long.

    The sum of count * log2(count) over a window's characters changes only by
    the character that leaves and the one that enters, so each step costs two
    counts instead of a new histogram.  Shorter strings count as one window.
    """
    size = F.least(F.length(candidate), F.lit(window))
    first = F.substring(candidate, F.lit(1), size)
    characters = F.filter(F.array_distinct(F.split(first, "")), lambda c: c != "")
    full = F.aggregate(characters, F.lit(0.0), lambda total, c: total + _weight(_occurrences(first, c)))

    def step(state: Column, at: Column) -> Column:
        stay = F.substring(candidate, at + 1, F.lit(window - 1))
        out, new = F.substring(candidate, at, F.lit(1)), F.substring(candidate, at + F.lit(window), F.lit(1))
        less, more = _occurrences(stay, out), _occurrences(stay, new)
        total = state["total"] - _weight(less + 1) + _weight(less) - _weight(more) + _weight(more + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    slides = F.when(F.length(candidate) > window, F.sequence(F.lit(1), F.length(candidate) - window)).otherwise(
        F.array().cast("array<int>"))
    least = F.aggregate(slides, F.struct(full.alias("total"), full.alias("least")), step, lambda s: s["least"])
    return F.log2(size.cast("double")) - least / size


def _random(candidate: Column) -> Column:
    """Whether a candidate looks like a random key, by the entropy of its character class.

    Only keys in both cases are written with separators inside; in one case,
    separators join ids and numbers, so each run between them counts alone.
    """
    checksum = F.regexp_like(candidate, F.lit(f"^{CHECKSUM}$"))

    def has(text: Column, characters: str) -> Column:
        return F.regexp_like(text, F.lit(f"[{characters}]"))

    def reaches(text: Column) -> Column:
        bits = (F.when(F.regexp_like(text, F.lit(r"^(?:[0-9a-f]+|[0-9A-F]+)$")), HEX_BITS)
                .when(has(text, "a-z") & has(text, "A-Z"), MIXED_BITS).when(has(text, "a-z"), LOWER_BITS).otherwise(UPPER_BITS))
        return (F.length(text) >= WINDOW) & has(text, "0-9") & has(text, "A-Za-z") & (highest_entropy(text) >= bits)

    joined = has(candidate, "a-z") & has(candidate, "A-Z")
    runs = F.when(joined, F.array(candidate)).otherwise(F.regexp_extract_all(candidate, F.lit("[A-Za-z0-9]{20,}"), F.lit(0)))
    return ~checksum & F.exists(runs, reaches)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to the rows of ``docs``: spans of secrets in column ``text``.

    Each span has ``start``, ``end`` and ``kind`` (an index into ``KINDS``),
    sorted by start and kind.  ``assign`` is a value of six or more characters
    given to a password, secret, token or key; ``access`` an access key id;
    ``hex`` a long hexadecimal string; ``entropy`` any other long string with a
    window whose entropy is too high for words of its character class, without
    the words and examples that separators join to it.  Null and empty texts have none.  A column that is
    already called ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.concat(_spans(text, ASSIGN, 0, _long_value), _spans(text, ACCESS, 1), _spans(text, HEX, 2),
                     _spans(text, CANDIDATE, 3, _random))
    return docs.withColumn("secrets", F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every secret found by ``find_secrets``; other text stays as it is.

    Null texts stay null.  Overlapping secrets get one mark.  A column that is already called
    ``secrets`` stays as it is.
    """
    own = "column of the caller"
    found = find_secrets(docs.withColumnRenamed("secrets", own))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["parts"], F.array(gap, F.lit(mark))))
                        .otherwise(state["parts"]).alias("parts"))

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets").withColumnRenamed(
        own, "secrets")
