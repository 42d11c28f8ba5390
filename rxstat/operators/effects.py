"""What each value of several factors adds to a measure when the other factors are held equal.

The measure is modelled as a sum of one effect per factor.  Spark adds up how often two values occur
together and the measure per value; least squares needs nothing else.  The system to solve has one row
per value (substances, regions and years), however many rows there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def factor_effects(rows: DataFrame, factors: dict[str, str], measure: str) -> DataFrame:
    """Compare each value's rows with all others, plainly and with the other factors held equal.

    ``factors`` maps names to columns; values are compared as text and must not be null.  Returns
    factor, value, rows, plain_difference and adjusted_difference.  Differences are null where there
    are no other rows; the adjusted one also where the rows cannot tell the factors apart.
    """
    values = F.array(*(F.struct(F.lit(f).alias("factor"), F.col(c).cast("string").alias("value")) for f, c in factors.items()))
    named = rows.select(values.alias("values"), F.col(measure).cast("double").alias("y"))
    pairs = (named.select(F.explode("values").alias("one"), "values", "y").select("one", F.explode("values").alias("two"), "y")
             .groupBy("one", "two").agg(F.count("*").alias("n"), F.sum("y").alias("y")).collect())
    names = sorted({tuple(p.one) for p in pairs})
    at = {name: i for i, name in enumerate(names)}
    together, sums = np.zeros((len(names), len(names))), np.zeros(len(names))
    for p in pairs:
        together[at[tuple(p.one)], at[tuple(p.two)]] = p.n
        if p.one == p.two:
            sums[at[tuple(p.one)]] = p.y
    counts = np.diag(together) if names else sums
    inverse = np.linalg.pinv(together, hermitian=True) if names else together
    effects = inverse @ sums
    out = []
    for i, (factor, value) in enumerate(names):
        same = np.array([f == factor for f, _ in names])
        others = same & (np.arange(len(names)) != i)
        rest = counts[others].sum()
        plain = adjusted = None
        if rest:
            plain = float(sums[i] / counts[i] - sums[others].sum() / rest)
            contrast = np.where(others, -counts / rest, 0.0)
            contrast[i] = 1.0
            # A contrast that the rows determine lies in the space that their counts span.
            if np.allclose(together @ (inverse @ contrast), contrast, atol=1e-7):
                adjusted = float(contrast @ effects)
        out.append((factor, value, int(counts[i]), plain, adjusted))
    return rows.sparkSession.createDataFrame(
        out, "factor string, value string, rows long, plain_difference double, adjusted_difference double")
