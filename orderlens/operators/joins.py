"""Join policy of the jobs and repeat removal before joins.

Joins are written without hints.  Spark broadcasts a side only when its size is
known to be below ``spark.sql.autoBroadcastJoinThreshold``: statically from
file statistics, or at runtime from the measured shuffle output under adaptive
execution; beyond the threshold it plans a sort-merge join (with skew splitting).
Explicit ``broadcast`` hints are used only for sides bounded by construction
(one row per partition, per cluster, per category position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_key_repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` value, for tables whose rows sharing a key are exact copies.

    Written as a group-by with ``any_value`` (same rows as ``dropDuplicates(key)``):
    unused columns are pruned from the scan, and the plan stays an ordinary
    aggregate that later set operations (``exceptAll``) handle.
    """
    others = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)
