"""Weighted sampling without replacement for many users at once, without pairing every user with every item.

Drawing items one after another with probability proportional to weight among those not
yet drawn is the same as an exponential race: item i gets key Eᵢ/wᵢ (Eᵢ standard
exponential) and the c smallest keys win. Only small keys matter, so the race runs up to a
time τ chosen on the driver so that each user expects comfortably more than c items below
it. Each item then draws, on its own and for one range of users at a time, those for whom
its key falls below τ — a binomial count and a uniform choice of that many users, seeded by
the item's hash and the range — and their keys from the exponential truncated at τ. Work is
proportional to the rows kept, not to users × items. Users left with fewer than c items continue the race past τ (the
exponential is memoryless, so keys above τ are τ plus a fresh exponential); the last
round runs to infinity, so every user gets min(c, items) items and the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ids import dense_codes
from cadenza.sources.tables import materialize

_GRID = 48
_RANGE = 1 << 16  # users drawn for in one step, which bounds the memory that a popular item takes


def _race_time(items: DataFrame, target: float) -> float:
    """Smallest τ on a geometric grid with Σ(1 − e^(−wτ)) ≥ target; infinity when no grid point reaches it."""
    total = items.agg(F.sum("weight")).first()[0] or 0.0
    if total <= 0:
        return math.inf
    grid = [target * (10 ** (6 * j / (_GRID - 1))) / total for j in range(_GRID)]
    row = items.agg(*[F.sum(F.lit(1.0) - F.exp(-F.col("weight") * F.lit(t))).alias(f"e{j}")
                      for j, t in enumerate(grid)]).first()
    for j, t in enumerate(grid):
        if row[f"e{j}"] >= target:
            return t
    return math.inf


def _frame(users: list, items: list, keys: list) -> pd.DataFrame:
    return pd.DataFrame({"user_idx": np.concatenate(users), "item": np.concatenate(items), "key": np.concatenate(keys)})


def _entrants(seed: int, round_no: int, users: int, start: float, stop: float):
    """Per batch of items: (user_idx, item, key) for users whose key for the item lies in [start, stop)."""
    def run(batches):
        for pdf in batches:
            us, its, ks = [], [], []
            for item, w, h, part in zip(pdf["item"], pdf["weight"], pdf["h"], pdf["part"]):
                h, first = int(h) & 0xFFFFFFFFFFFFFFFF, int(part) * _RANGE
                here = min(_RANGE, users - first)
                rng = np.random.default_rng([seed, round_no, h & 0xFFFFFFFF, h >> 32, int(part)])
                q = 1.0 if math.isinf(stop) else -math.expm1(-w * (stop - start))
                m = int(rng.binomial(here, q)) if q < 1.0 else here
                if m == 0:
                    continue
                idx = first + (rng.choice(here, size=m, replace=False) if m < here else np.arange(here))
                v = rng.random(m)
                us.append(idx.astype(np.int64))
                its.append(np.full(m, item, dtype=object))
                ks.append(start - np.log1p(-v * q) / w)
                if sum(map(len, us)) >= _RANGE:
                    yield _frame(us, its, ks)
                    us, its, ks = [], [], []
            if us:
                yield _frame(us, its, ks)
    return run


def sample_without_replacement(items: DataFrame, users: DataFrame, seed: int = 42, margin: float = 1.25,
                               max_rounds: int = 4) -> DataFrame:
    """(user, item, key) for each user's ``need`` items drawn without replacement with probability ∝ ``weight``.

    ``items`` has (item string, weight double > 0); ``users`` has (user long, need int).
    Keys order a user's items by the order in which they were drawn.
    """
    items = items.select("item", F.col("weight").cast("double"), F.xxhash64("item").alias("h"))
    n_items = items.count()
    most = users.agg(F.max("need")).first()[0] or 0
    target = min(float(n_items), margin * most + 20.0)
    tau = _race_time(items, target)
    pending = users
    start = 0.0
    kept = None
    for round_no in range(max_rounds):
        stop = tau if round_no < max_rounds - 1 else math.inf
        coded = dense_codes(pending, "user", "user_idx")
        size = coded.count()
        ranges = F.explode(F.sequence(F.lit(0), F.lit(max(0, size - 1) // _RANGE))).alias("part")
        dealt = items.select("*", ranges).repartition("item", "part")
        drawn = (dealt.mapInPandas(_entrants(seed, round_no, size, start, stop), "user_idx long, item string, key double")
                 .join(coded, "user_idx").select("user", "item", "key"))
        if kept is not None:
            drawn = drawn.join(kept.select("user", "item"), ["user", "item"], "left_anti")
        kept = materialize(drawn if kept is None else kept.unionByName(drawn), "weighted_sample")
        have = kept.groupBy("user").agg(F.count("*").alias("have"))
        pending = (users.join(have, "user", "left")
                   .where(F.coalesce(F.col("have"), F.lit(0)) < F.least(F.col("need"), F.lit(n_items)))
                   .select("user", "need"))
        pending = materialize(pending, "weighted_sample")
        if pending.limit(1).count() == 0 or math.isinf(stop):
            break
        start, tau = stop, stop * 4
    w = Window.partitionBy("user").orderBy("key", "item")
    return (kept.join(users, "user").withColumn("__r", F.row_number().over(w))
            .where(F.col("__r") <= F.col("need")).select("user", "item", "key"))
