"""Quality rules by distribution divergence.

A document is compared with the other documents of its language in two ways:
how its characters spread over classes (letters, digits, symbols, ...) and how
often the language's common words occur. The distance is Jensen-Shannon's, 0 for
equal and 1 for disjoint distributions. Symbol junk, shouting and word lists
without grammar lie far from their language; prose lies near it.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.llm.texts import per_text, stored, text_bytes

#: Function words that are among the most frequent of their language.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on are this at from or an which have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más es",
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other_letter")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("characters", "common_words")]
)

_PUNCTUATION = b".,;:!?'\"-()"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _class_matrix() -> np.ndarray:
    """Which class each byte counts for; a longer character counts once, by its first byte."""
    matrix = np.zeros((256, len(CLASSES)))
    for byte in range(256):
        if 0x80 <= byte < 0xC0:
            continue
        char = bytes([byte])
        matrix[byte, 6 if byte >= 0xC0 else 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3 if char.isspace() else 4 if char in _PUNCTUATION else 5] = 1
    return matrix


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the list holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _measurer():
    matrix, index = _class_matrix(), {word.encode(): i for i, word in enumerate(VOCABULARY)}

    def measure(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        characters = byte_counts @ matrix
        plain = text.translate(_PLAIN).split()
        common = np.bincount([index[word] for word in plain if word in index], minlength=len(VOCABULARY) + 1)
        common[-1] = len(plain) - common.sum()
        return (
            len(words),
            len(b"".join(words).translate(None, _CONTINUATION)),
            int(byte_counts[list(_SYMBOLS)].sum()),
            len(lines) - len(set(lines)),
            repeated_window_words(words),
            (characters / max(characters.sum(), 1)).tolist(),
            (common / max(len(plain), 1)).tolist(),
        )

    return measure


measures = per_text(_measurer, MEASURES)


def base_failed(found: Column) -> Column:
    """Too short, or more than half of the words in repeated passages."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def language_references(found: DataFrame) -> DataFrame:
    """Mean histograms of each language over all its different texts, given their ``lang`` and measures ``m``.

    One row per language: ``lang`` and the two reference histograms. Shares are averaged
    by text, so long texts do not outweigh others.
    """
    shares = found.select("lang", F.posexplode(F.concat("m.characters", "m.common_words")).alias("bin", "share"))
    means = shares.groupBy("lang", "bin").agg(F.avg("share").alias("share"))
    bins = means.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("bin", "share"))), lambda x: x["share"]).alias("shares"))
    n = len(CLASSES)
    return bins.select("lang", F.slice("shares", 1, n).alias("characters"), F.slice("shares", n + 1, len(VOCABULARY) + 1).alias("common_words"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (base 2) of two histograms given as arrays of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)) / 2)


def length_band(n_words: Column) -> Column:
    """Documents of one band differ in length by less than a factor of two."""
    return F.floor(F.log2(F.greatest(n_words, F.lit(1))))


def word_limits(found: DataFrame, references: DataFrame, spread: float, usual: float, weight: int) -> DataFrame:
    """The largest common-word distance ``word_limit`` that is usual in each ``language`` and length ``band``.

    It lies ``spread`` times as far above the median as the upper quartile does, which
    a minority of junk hardly moves. A few texts tell little about what is usual, so
    the limit is averaged with that of ``weight`` further texts at ``usual`` + 2 / sqrt(n)
    for n words.
    """
    joined = found.join(references, found["lang"].eqNullSafe(references["lang"]))
    distance = jensen_shannon(F.col("m.common_words"), references["common_words"])
    strays = joined.select(references["lang"].alias("language"), length_band(F.col("m.n_words")).alias("band"), distance.alias("distance"))
    bands = strays.groupBy("language", "band").agg(F.percentile_approx("distance", [0.5, 0.75]).alias("q"), F.count("*").alias("n"))
    own = F.col("q")[0] + spread * (F.col("q")[1] - F.col("q")[0])
    general = usual + 2 / F.sqrt(F.pow(F.lit(2.0), F.col("band")))
    return bands.select("language", "band", ((F.col("n") * own + weight * general) / (F.col("n") + weight)).alias("word_limit"))


def judge_documents(docs: DataFrame, max_character_distance: float = 0.15, max_word_distance: float = 0.2, min_words: int = 50, word_spread: float = 5.0, prior_texts: int = 5) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, with its measures and ``kept``.

    ``kept`` is false where the base rules fail, or where either distance to the
    document's language exceeds its limit. Short documents stray further by chance.
    So the limit for common words follows from how far all texts of that language
    and length stray (``word_spread``, ``max_word_distance`` and ``prior_texts``, see
    ``word_limits``). That for characters is ``max_character_distance`` + 1 / sqrt(n) for
    n words. Histograms of fewer than ``min_words`` words are too noisy to compare; such
    documents pass the divergence rules. References and limits count each different
    text once, however many copies it has, and hold for languages of any size: the only
    text of a language equals its reference and passes.
    A null text has no words and fails the base rules. Documents without a
    language form a group of their own. Repeated rows are judged alike.
    """
    measured = docs.select("lang", F.xxhash64("text").alias("text_key"), measures(text_bytes("text")).alias("m")).where(~base_failed(F.col("m")))
    found = stored(measured.dropDuplicates(["lang", "text_key"]), "language-measures")
    references = stored(language_references(found), "language-references")
    limits = stored(word_limits(found, references, word_spread, max_word_distance, prior_texts), "word-limits")
    row = docs.select(F.struct("*").alias("document"))
    judging = row.withColumn("m", measures(text_bytes("document.text")))
    joined = judging.join(references, F.col("document.lang").eqNullSafe(references["lang"]), "left")
    joined = joined.join(limits, F.col("document.lang").eqNullSafe(F.col("language")) & (length_band(F.col("m.n_words")) == F.col("band")), "left")
    comparable = F.col("m.n_words") >= min_words
    distance = lambda name: F.when(comparable, jensen_shannon(F.col(f"m.{name}"), references[name]))
    judged = joined.select("document", "m", "word_limit", distance("characters").alias("character_distance"), distance("common_words").alias("word_distance"))
    chance = 1 / F.sqrt(F.greatest(F.col("m.n_words"), F.lit(1)))
    far = (F.col("character_distance") > max_character_distance + chance) | (F.col("word_distance") > F.col("word_limit"))
    failed = base_failed(F.col("m"))
    return judged.select(
        "document",
        *(F.col(f"m.{name}").alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns."""
    return judge_documents(docs).where("kept").select("document.*")
