"""Per-feature standardization: fit mean and sample standard deviation in
one aggregate pass, then apply ``(x - mean) / std`` as column arithmetic.

The fitted statistics are a handful of numbers per feature, so they travel
to the executors as literals inside the generated code; the rows never go
through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Scaler:
    names: list[str]
    n: int
    means: list[float]
    stds: list[float | None]

    def scaled_values(self, features: str | Column = "features") -> list[Column]:
        """Standardized feature columns; a feature with std 0 (or undefined)
        scales to 0.0."""
        f = F.col(features) if isinstance(features, str) else features
        out = []
        for k, (m, s) in enumerate(zip(self.means, self.stds)):
            if s is None or s == 0.0 or m is None:
                out.append(F.lit(0.0))
            else:
                out.append((f[k] - F.lit(float(m))) / F.lit(float(s)))
        return out

    def transform(self, df: DataFrame, features: str = "features",
                  output: str = "scaled") -> DataFrame:
        return df.withColumn(output, F.array(*self.scaled_values(features)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k + 1, name, self.n, m, s)
                for k, (name, m, s) in enumerate(zip(self.names, self.means, self.stds))]
        return spark.createDataFrame(
            rows, "feature_no int, feature string, n bigint, mean double, std double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["feature_no"])
        return Scaler([r["feature"] for r in rows], int(rows[0]["n"]) if rows else 0,
                      [r["mean"] for r in rows], [r["std"] for r in rows])


def fit_scaler(df: DataFrame, names: list[str], features: str = "features") -> Scaler:
    """Mean and sample standard deviation (divisor n - 1, NULL below two
    rows) of each element of an ``array<double>`` column."""
    f = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(len(names)):
        aggs += [F.avg(f[k]).alias(f"m{k}"), F.stddev_samp(f[k]).alias(f"s{k}")]
    r = df.agg(*aggs).first()
    n = int(r["n"])
    stds = [None if n < 2 else r[f"s{k}"] for k in range(len(names))]
    return Scaler(list(names), n, [r[f"m{k}"] for k in range(len(names))], stds)
