"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The visible text gives likelihoods from letter sequences, the markup may declare a
language, and the address may end in a country's suffix. The prior comes from the
other pages of the same host, smoothed towards its domain and all pages.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.llm.texts import per_text, stored, text_bytes

BINS = 1 << 16
#: Languages that pages under a country's suffix are usually in.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "it": "it", "nl": "nl", "pt": "pt", "br": "pt", "pl": "pl"}

#: What a reader of a page does not see: how it starts, and how it ends before a last ">".
_HIDDEN = [(b"<!--", b"--"), (rb"<script\b", b"</script"), (rb"<style\b", b"</style"), (rb"<head\b", b"</head"), (rb"<nav\b", b"</nav")]
_HIDDEN = [(re.compile(start + b".*?" + end + b"(?=>)", re.S), end + b">") for start, end in _HIDDEN]
_TAG = re.compile(rb"<[^>]*>")
#: The part of a host name that one owner registers, such as a.com or a.co.uk.
_DOMAIN = r"(?:[^.]+\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+\.[^.]+|[^.]+)$"
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def visible_text(html: bytes) -> bytes:
    """A page's text in lower case, without tags, comments, scripts, styles, head and navigation.

    Each pattern is searched only up to its last end, so that what never ends is not
    searched again from every start.
    """
    text = html.lower()
    for pattern, end in _HIDDEN:
        before, found, after = text.rpartition(end)
        text = pattern.sub(b"<", before + found) + after
    before, found, after = text.rpartition(b">")
    return _TAG.sub(b" ", before + found) + after


def sequence_bins(text: bytes) -> np.ndarray:
    """A bin for every three neighbouring bytes of a text's letters and spaces."""
    data = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(40503)) % BINS if len(data) > 3 else np.empty(0, np.uint32)


def fit_letters(labelled: DataFrame, per_language: int = 1000, max_bytes: int = 20_000, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each bin in each, from a sample of ``text`` and ``lang``.

    Each language gives up to ``per_language`` different texts of at most ``max_bytes``:
    those with the smallest hashes, so the choice does not depend on how the table is
    stored. Hashes are compared first, and only the chosen texts reach the driver.
    """
    keyed = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") <= max_bytes)).select("lang", "text", F.xxhash64("text").alias("key"))
    smallest = keyed.select("lang", "key").distinct()
    # first within parts of each language, so that no task sees all hashes of a common one
    for part in (F.pmod("key", F.lit(256)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("lang", part).orderBy("key"))
        smallest = smallest.withColumn("place", place).where(F.col("place") <= per_language)
    largest = dict(smallest.groupBy("lang").agg(F.max("key")).collect())
    if not largest:
        return [], np.empty((0, BINS))
    limits = F.create_map(*(F.lit(x) for pair in largest.items() for x in pair))
    sample = keyed.where(F.col("key") <= limits[F.col("lang")]).dropDuplicates(["key", "lang"]).collect()
    languages = sorted(largest)
    counts = np.full((len(languages), BINS), smoothing)
    for row in sample:
        counts[languages.index(row["lang"])] += np.bincount(sequence_bins(row["text"].encode()), minlength=BINS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(model: np.ndarray, trust: float):
    """The column function that gives a page's log-likelihoods by language.

    Neighbouring letters depend on one another, so a page speaks with the weight of
    ``trust`` independent sequences at most, and less when it is short.
    """

    def start():
        table = np.ascontiguousarray(model.T)

        def weigh(html: bytes) -> tuple:
            bins = sequence_bins(visible_text(html))
            return ((table[bins].sum(axis=0) * (min(1, trust / max(len(bins), 1)))).tolist(),)

        return weigh

    return per_text(start, T.StructType([T.StructField("text", T.ArrayType(T.DoubleType()))]))


def normalised(logs: Column) -> Column:
    """Probabilities from an array of log-weights."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda total, y: total + y))


def summed(logs: list[Column]) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), logs)


def pointing_to(language: Column, languages: list[str], reliability: float) -> Column:
    """Log-likelihoods of a declared ``language``; none where it is missing or unknown."""
    other = (1 - reliability) / max(len(languages) - 1, 1)
    return F.transform(F.array(*map(F.lit, languages)), lambda x: F.when(language.isin(languages), F.log(F.when(x == language, reliability).otherwise(other))).otherwise(0.0))


def identify_languages(
    pages: DataFrame, labelled: DataFrame, per_language: int = 1000, trust: float = 200.0, declared_reliability: float = 0.9, suffix_reliability: float = 0.8, strength: float = 5.0
) -> DataFrame:
    """``page_id``, ``lang``, its ``probability`` and the evidence, one row per page.

    ``labelled`` (``text``, ``lang``) trains the letter model. A host's prior is made of
    the expected languages of its other pages and ``strength`` pages of its domain,
    the domain's of its pages and ``strength`` pages of the whole table. Pages without
    address share one host; a null or empty page is judged by its address and host
    alone. Repeated rows are judged alike. Without labelled rows ``lang`` is null.
    """
    languages, model = fit_letters(labelled, per_language)
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select("page_id", none.alias("lang"), none.cast("double").alias("probability"), none.alias("text_lang"), none.alias("declared_lang"), none.alias("host"))
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    suffix = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))[F.element_at(F.split("host", r"\."), -1)]
    read = pages.select("page_id", host.alias("host"), declared.alias("declared"), text_evidence(model, trust)(text_bytes("html"))["text"].alias("text"))
    evidence = read.select(
        "page_id", "host", F.regexp_extract("host", _DOMAIN, 0).alias("domain"), "declared", "text",
        summed([F.col("text"), pointing_to(F.col("declared"), languages, declared_reliability), pointing_to(suffix, languages, suffix_reliability)]).alias("logs"),
    )
    weighed = stored(evidence.withColumn("expected", normalised(F.col("logs"))), "page-evidence")

    sums = lambda name: [F.sum(F.col("expected")[i]).alias(f"{name}{i}") for i in range(len(languages))]
    hosts = weighed.groupBy("domain", "host").agg(*sums("h"))
    domains = weighed.groupBy("domain").agg(*sums("d"))
    total = weighed.agg(*sums("t")).first()
    pages_in_all = sum(x or 0 for x in total) or 1
    overall = [((x or 0) + 1) / (pages_in_all + len(languages)) for x in total]
    size = lambda name: reduce(lambda a, b: a + b, (F.col(f"{name}{i}") for i in range(len(languages))))
    domain_prior = [(F.col(f"d{i}") + strength * overall[i]) / (size("d") + strength) for i in range(len(languages))]
    known = stored(hosts.join(domains, "domain").select("host", F.array(*(f"h{i}" for i in range(len(languages)))).alias("seen"), size("h").alias("n"), F.array(*domain_prior).alias("domain_prior")), "host-languages")
    # a page is left out of its own host's counts
    others = F.zip_with("seen", "expected", lambda seen, own: F.greatest(seen - own, F.lit(0.0)))
    prior = F.zip_with(others, "domain_prior", lambda seen, base: F.log((seen + strength * base) / (F.greatest(F.col("n") - 1, F.lit(0.0)) + strength)))
    judged = weighed.join(known, "host").withColumn("posterior", normalised(summed([F.col("logs"), prior])))
    best = lambda weights: F.element_at(F.array(*map(F.lit, languages)), F.array_position(weights, F.array_max(weights)).cast("int"))
    return judged.select(
        "page_id", best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"), best(F.col("text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang"), "host"
    )
