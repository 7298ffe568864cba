"""Device pairs whose drop-off rate is abnormally high compared with the rest.

Each (device_os, app_version) pair's drop-off rate is compared with the
rate of all other pairs. A pair is flagged when its rate is higher and chance
would bring as many drop-offs less than once in ``1 / max_chance`` times. The
bound on that chance (Chernoff's) holds for any number of sessions, so small
pairs are judged like large ones. A z-score is given for ranking.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_off_anomalies(kpi: DataFrame, max_chance: float = 0.001) -> DataFrame:
    """Score every row of the drop-off KPI against the rest; flag the outliers.

    Output: device_os, app_version, total_sessions, drop_off_sessions,
    drop_off_rate_pct, rest_rate_pct, z_score and is_anomaly. The KPI has one
    row per device pair, a set bounded by the device catalogue, so the global
    totals are taken with an unpartitioned window over it.
    """
    everything = Window.partitionBy()
    n, d = F.col("total_sessions").cast("double"), F.col("drop_off_sessions").cast("double")
    n_all = F.sum("total_sessions").over(everything).cast("double")
    d_all = F.sum("drop_off_sessions").over(everything).cast("double")
    scored = kpi.select(
        "*",
        (n_all - n).alias("rest_n"),
        (d_all - d).alias("rest_d"),
    )
    rest_n, rest_d = F.col("rest_n"), F.col("rest_d")
    p_pair = d / n
    p_rest = F.when(rest_n > 0, rest_d / rest_n)
    pooled = (d + rest_d) / (n + rest_n)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n + F.lit(1.0) / rest_n))
    z = F.when((rest_n > 0) & (se > 0), (p_pair - p_rest) / se)
    # The rest's rate, kept off 0 and 1 so that its logarithm exists.
    rest = (rest_d + 0.5) / (rest_n + 1)
    part = F.when(p_pair < 1, (1 - p_pair) * F.log((1 - p_pair) / (1 - rest))).otherwise(F.lit(0.0))
    evidence = n * (p_pair * F.log(p_pair / rest) + part)
    return scored.select(
        "device_os",
        "app_version",
        "total_sessions",
        "drop_off_sessions",
        "drop_off_rate_pct",
        (p_rest * F.lit(100.0)).alias("rest_rate_pct"),
        z.alias("z_score"),
        F.coalesce(
            (rest_n > 0) & (p_pair > rest) & (evidence >= -math.log(max_chance)), F.lit(False)
        ).alias("is_anomaly"),
    )
