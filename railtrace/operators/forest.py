"""Isolation-forest layer, fitted per locomotive.

Eligible rows are a locomotive's moving buckets, and only locomotives with
enough of them take part. Median filling and standardisation are window
aggregates in Spark. Fitting and scoring run in ``groupBy(key).applyInPandas``
on the locomotive's key, time and ten standardised features, nothing else.
The group holds one row per eligible bucket, bounded by the bucket grain.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each
tree is grown on ``min(sample_size, n)`` rows drawn without replacement, to
depth ``ceil(log2(sample))``; a node splits a random non-constant feature at a
uniform point between its minimum and maximum. The path length of a row is
its leaf depth plus ``c(leaf size)`` and its score ``2 ** (-mean path / c(sample))``.
Each group is sorted by time and seeded from the seed and the locomotive, so
partitioning and reruns cannot change a score.
"""

from __future__ import annotations

import math
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import ForestConfig

EULER_GAMMA = 0.5772156649
SLICE_ROWS = 8192


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """``c(n)``: mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def grow_forest(x: np.ndarray, samples: np.ndarray, max_depth: int, rng: np.random.Generator):
    """Grow one isolation tree per row of ``samples`` (row indices into ``x``), all at once.

    Node ids are global across the trees; tree ``t`` has root ``t``. Each
    level handles every splitting node of every tree with a few vectorised
    operations: rows are sorted by node, per-node minima and maxima come from
    ``reduceat``, and each splitting node draws its feature among its
    non-constant ones and a uniform threshold between that feature's bounds.
    Returns flat node arrays: split feature (-1 for a leaf), threshold, left
    child, right child, node size and node depth.
    """
    trees, m = samples.shape
    xs_all = x[samples.reshape(-1)]
    cap = trees * (2 * m + 1)
    feat = np.full(cap, -1, dtype=np.int64)
    thr = np.zeros(cap)
    left = np.full(cap, -1, dtype=np.int64)
    right = np.full(cap, -1, dtype=np.int64)
    depth = np.zeros(cap)
    node_of = np.repeat(np.arange(trees, dtype=np.int64), m)
    n_nodes = trees
    level = np.arange(trees, dtype=np.int64)
    for d in range(max_depth):
        counts = np.bincount(node_of, minlength=n_nodes)
        level = level[counts[level] >= 2]
        if level.size == 0:
            break
        rows = np.flatnonzero(np.isin(node_of, level))
        rows = rows[np.argsort(node_of[rows], kind="stable")]
        nodes, starts = np.unique(node_of[rows], return_index=True)
        xs = xs_all[rows]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        varying = hi > lo
        k = varying.sum(axis=1)
        split = k > 0
        if not split.any():
            break
        nodes, lo, hi, varying, k = nodes[split], lo[split], hi[split], varying[split], k[split]
        pick = np.minimum((rng.random(nodes.size) * k).astype(np.int64), k - 1)
        f = np.argmax(np.cumsum(varying, axis=1) > pick[:, None], axis=1)
        a = lo[np.arange(nodes.size), f]
        b = hi[np.arange(nodes.size), f]
        t = a + rng.random(nodes.size) * (b - a)
        lid = n_nodes + 2 * np.arange(nodes.size)
        rid = lid + 1
        n_nodes += 2 * nodes.size
        feat[nodes], thr[nodes], left[nodes], right[nodes] = f, t, lid, rid
        depth[lid] = depth[rid] = d + 1
        slot = np.full(n_nodes, -1, dtype=np.int64)
        slot[nodes] = np.arange(nodes.size)
        moving = rows[slot[node_of[rows]] >= 0]
        j = slot[node_of[moving]]
        go_left = xs_all[moving, f[j]] < t[j]
        node_of[moving] = np.where(go_left, lid[j], rid[j])
        level = np.concatenate([lid, rid])
    size = np.bincount(node_of, minlength=n_nodes).astype(float)
    return feat[:n_nodes], thr[:n_nodes], left[:n_nodes], right[:n_nodes], size, depth[:n_nodes]


def mean_path_lengths(x: np.ndarray, forest, trees: int) -> np.ndarray:
    """Mean path length of every row of ``x`` over all trees, vectorised over trees and rows."""
    feat, thr, left, right, size, depth = forest
    n = x.shape[0]
    node = np.repeat(np.arange(trees, dtype=np.int64), n)
    rows = np.tile(np.arange(n), trees)
    while True:
        f = feat[node]
        inner = np.flatnonzero(f >= 0)
        if inner.size == 0:
            break
        nd = node[inner]
        go_left = x[rows[inner], f[inner]] < thr[nd]
        node[inner] = np.where(go_left, left[nd], right[nd])
    lengths = depth[node] + average_path_length(size[node])
    return lengths.reshape(trees, n).mean(axis=0)


def fit_forest(x: np.ndarray, trees: int, sample_size: int, rng: np.random.Generator) -> tuple[tuple[np.ndarray, ...], int]:
    """A forest grown on the rows of ``x``, and how many rows each tree drew."""
    m = min(sample_size, len(x))
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    samples = np.stack([rng.choice(len(x), size=m, replace=False) for _ in range(trees)])
    return grow_forest(x, samples, max_depth, rng), m


def score_rows(x: np.ndarray, forest: tuple[np.ndarray, ...], trees: int, drawn: int) -> np.ndarray:
    """Anomaly score in (0, 1] of each row of ``x`` under a forest whose trees drew ``drawn`` rows."""
    norm = average_path_length(np.array([drawn], dtype=float))[0]
    if norm <= 0 or not len(x):
        return np.ones(len(x))
    # in slices, as each row is followed through all trees at once
    paths = [mean_path_lengths(x[at : at + SLICE_ROWS], forest, trees) for at in range(0, len(x), SLICE_ROWS)]
    return np.power(2.0, -np.concatenate(paths) / norm)


def isolation_scores(x: np.ndarray, trees: int, sample_size: int, rng: np.random.Generator) -> np.ndarray:
    """Anomaly score in (0, 1] of each row of ``x``, higher where more isolated, under a forest grown on them."""
    if not len(x):
        return np.zeros(0)
    forest, drawn = fit_forest(x, trees, sample_size, rng)
    return score_rows(x, forest, trees, drawn)


def eligible_buckets(features: DataFrame, key: str = "locoid", cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """Moving buckets of locomotives with more than ``min_moving_buckets`` of them.

    The count per locomotive is a window aggregate, so no join is needed.
    """
    moving = features.where(F.col("pct_moving") > F.lit(cfg.moving_share))
    counted = moving.withColumn("_moving", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.where(F.col("_moving") > cfg.min_moving_buckets).drop("_moving")


def standardized_inputs(eligible: DataFrame, key: str = "locoid", cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """``z_<feature>`` per eligible row: median-filled, then z-scored per locomotive.

    A NULL takes the median of that feature's non-NULL values on the
    locomotive's eligible rows; the z-score uses the population deviation of
    the filled values. A constant or all-NULL feature gives 0.
    """
    w = Window.partitionBy(key)
    filled = eligible.select(
        key, "ts",
        *[F.coalesce(F.col(f).cast("double"), F.median(f).over(w)).alias(f) for f in cfg.features],
    )
    z = {}
    for f in cfg.features:
        mean = F.avg(f).over(w)
        sd = F.stddev_pop(f).over(w)
        z[f"z_{f}"] = F.coalesce(
            F.when(sd > 0, (F.col(f) - mean) / sd).otherwise(F.lit(0.0)), F.lit(0.0)
        )
    return filled.select(key, "ts", *[v.alias(k) for k, v in z.items()])


def _fit_and_score_group(key: str, columns: list[str], seed: int, trees: int, sample_size: int, contamination: float):
    """Per locomotive: fit on all rows, score and flag them."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        rng = np.random.default_rng([seed, zlib.crc32(str(pdf[key].iloc[0]).encode())])
        x = pdf[columns].to_numpy(dtype=float, na_value=0.0)
        s = isolation_scores(x, trees, sample_size, rng)
        cut = np.percentile(s, 100.0 * (1.0 - contamination))
        return pd.DataFrame(
            {key: pdf[key], "ts": pdf["ts"], "score": s, "anomaly_ml": (s > cut).astype("int32")}
        )

    return run


def _ship_code() -> None:
    """Send this module's code with its functions, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forest_scores(standardized: DataFrame, key: str = "locoid", cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """Fit one forest per locomotive on its standardised rows; score and flag them.

    Returns ``(key, ts, score, anomaly_ml)``. Each locomotive is fitted and scored in
    one grouped call on all its rows: every tree draws ``sample_size`` of them. A group
    is bounded by the bucket grain (about 40,000 rows of ten numbers in four weeks
    of minutes). ``anomaly_ml`` is 1 where the score lies strictly above the
    locomotive's ``1 - contamination`` quantile.
    """
    _ship_code()
    columns = [f"z_{f}" for f in cfg.features]
    rows = standardized.select(key, "ts", *columns)
    fit_and_score = _fit_and_score_group(key, columns, cfg.seed, cfg.trees, cfg.sample_size, cfg.contamination)
    key_type = rows.schema[key].dataType.simpleString()
    return rows.groupBy(key).applyInPandas(fit_and_score, schema=f"{key} {key_type}, ts timestamp_ntz, score double, anomaly_ml int")


LEARNED = "fill array<double>, mean array<double>, deviation array<double>, nodes array<array<double>>, drawn int, cut double"


def _scaled(x: np.ndarray, fill: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Rows with gaps filled, as deviations from the mean; 0 for a feature that never varied."""
    varies = deviation > 0
    return np.where(varies, (np.where(np.isnan(x), fill, x) - mean) / np.where(varies, deviation, 1.0), 0.0)


def learn_forests(history: DataFrame, key: str = "locoid", cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """What each locomotive's moving buckets teach: fill values, scaling, a forest and its score limit.

    One row per locomotive with enough moving buckets; ``nodes`` holds the forest's node arrays.
    """
    _ship_code()
    features, seed, trees, sample_size, share = list(cfg.features), cfg.seed, cfg.trees, cfg.sample_size, cfg.contamination

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable")
        raw = pdf[features].astype("float64")
        fill = raw.median().fillna(0.0).to_numpy()
        filled = np.where(raw.isna(), fill, raw)
        mean, deviation = filled.mean(axis=0), filled.std(axis=0)
        x = _scaled(filled, fill, mean, deviation)
        forest, drawn = fit_forest(x, trees, sample_size, np.random.default_rng([seed, zlib.crc32(str(pdf[key].iloc[0]).encode())]))
        cut = np.percentile(score_rows(x, forest, trees, drawn), 100.0 * (1.0 - share))
        learned = {"fill": [fill], "mean": [mean], "deviation": [deviation], "nodes": [[part.astype(float) for part in forest]], "drawn": [drawn], "cut": [cut]}
        return pd.DataFrame({key: pdf[key].iloc[:1].to_numpy(), **learned})

    rows = eligible_buckets(history, key, cfg).select(key, "ts", *features)
    return rows.groupBy(key).applyInPandas(learn, f"{key} {rows.schema[key].dataType.simpleString()}, {LEARNED}")


def flag_with_learned(buckets: DataFrame, learned: DataFrame, keep: list[str], key: str = "locoid", cfg: ForestConfig = ForestConfig()) -> DataFrame:
    """``key``, ``keep`` and ``anomaly_ml``: moving buckets that their locomotive's learned forest scores above its limit."""
    _ship_code()
    features, trees, moving_share = list(cfg.features), cfg.trees, cfg.moving_share

    def flag(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = rows[[key, *keep]].assign(anomaly_ml=np.int32(0))
        moving = (rows["pct_moving"].astype("float64") > moving_share).to_numpy()
        if len(known) and moving.any():
            row = known.iloc[0]
            x = _scaled(rows.loc[moving, features].to_numpy(float, na_value=np.nan), row["fill"], row["mean"], row["deviation"])
            feature, limit, left, right, size, depth = row["nodes"]
            forest = feature.astype(int), limit, left.astype(int), right.astype(int), size, depth
            out.loc[moving, "anomaly_ml"] = (score_rows(x, forest, trees, row["drawn"]) > row["cut"]).astype("int32")
        return out

    sent = buckets.select(key, *keep, "pct_moving", *features)
    kinds = ", ".join(f"{c} {sent.schema[c].dataType.simpleString()}" for c in (key, *keep))
    return sent.groupBy(key).cogroup(learned.groupBy(key)).applyInPandas(flag, f"{kinds}, anomaly_ml int")
