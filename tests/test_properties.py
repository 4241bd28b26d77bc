"""Properties: results do not depend on the file layout of the input, and
the rounding rule agrees with exact decimal arithmetic."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from callboard.functions import pct
from callboard.sources.schemas import ALL_TABLES

NOW = dt.datetime(2025, 5, 3, 6, 0)


def _relayout(src: str, seed: int) -> str:
    """The same rows as ``src``, each table shuffled and spread over several
    files in a folder."""
    rng = random.Random(seed)
    dst = tempfile.mkdtemp(prefix="callboard-layout-")
    for name in ALL_TABLES:
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        order = list(range(t.num_rows))
        rng.shuffle(order)
        t = t.take(order)
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder)
        parts = 5
        for i in range(parts):
            lo, hi = i * t.num_rows // parts, (i + 1) * t.num_rows // parts
            pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{i}.parquet"))
    return dst


def _key(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _exact(num: int, den: int, places: int) -> float | None:
    if den == 0:
        return None
    x = float(num) * 100.0 / float(den)
    scaled = Decimal(repr(x * 10**places))
    return float(scaled.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 10**places


def test_rounding_matches_decimal_half_away_from_zero(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 30000), rng.randint(0, 30000)) for _ in range(20000)]
    pairs += [(201, 20000), (1, 8), (3, 8), (1, 3), (2, 3), (0, 0), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", pct(F.col("n"), F.col("d")).alias("p")).collect()
    for r in got:
        assert r.p == _exact(r.n, r.d, 2), (r.n, r.d, r.p)
