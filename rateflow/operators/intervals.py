"""Bootstrap intervals of RMSE scores and of the gains between them.

A bootstrap draws as many rows as there are, with replacement, over and over. Rows are first dealt
to a fixed number of bags by a hash of their id, and the drawing is done with the bags' sums. The
table is so read once, whatever its size, and only the bags reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAGS = 8192
DRAWS = 4000
#: Bags times draws held at once.
DRAWS_AT_ONCE = 250


def bootstrap_scores(errors: DataFrame, models: Sequence[str], id_column: str = "rating_id", share: float = 0.95) -> list[tuple]:
    """(rmse, low, high, gain, gain low, gain high) for each column of ``models``, which hold prediction errors.

    A gain is the RMSE of the model before less its own; the first has none. Bounds leave out equal
    shares on both sides. The draws are fixed, so the same rows give the same bounds. Everything is
    None for a model with a NULL error, and without rows.
    """
    bag = F.pmod(F.xxhash64(id_column), F.lit(BAGS))
    sums = [F.sum(F.col(m) * F.col(m)).alias(f"s{i}") for i, m in enumerate(models)]
    known = [F.count(m).alias(f"n{i}") for i, m in enumerate(models)]
    table = errors.groupBy(bag.alias("bag")).agg(F.count(F.lit(1)).alias("n"), *sums, *known).toPandas().sort_values("bag")
    rows = table["n"].to_numpy(float)
    squares = table[[f"s{i}" for i in range(len(models))]].to_numpy(float)
    usable = [len(rows) > 0 and table[f"n{i}"].sum() == rows.sum() for i in range(len(models))]
    draw = np.random.default_rng(1)
    scores = [np.sqrt(squares.sum(axis=0)[None] / max(rows.sum(), 1.0))]
    for _ in range(DRAWS // DRAWS_AT_ONCE if len(rows) else 0):
        # A bag is drawn as often as a Poisson number says, independently of the others.
        times = draw.poisson(1.0, (DRAWS_AT_ONCE, len(rows)))
        times[times.sum(axis=1) == 0] = 1
        scores.append(np.sqrt(times @ squares / (times @ rows)[:, None]))
    tails = [(1 - share) / 2, (1 + share) / 2]

    def bounds(values: np.ndarray) -> tuple[float, ...]:
        return (float(values[0]), *map(float, np.quantile(values[1:], tails)))

    found, drawn = [], np.concatenate(scores)
    for i in range(len(models)):
        own = bounds(drawn[:, i]) if usable[i] else (None,) * 3
        gain = bounds(drawn[:, i - 1] - drawn[:, i]) if i and usable[i] and usable[i - 1] else (None,) * 3
        found.append(own + gain)
    return found
