"""Capacity planning and anomaly flags from per-window customer traffic.

Both are plain aggregations per customer, so a customer's history is never
gathered into one task: the forecast needs sums over the lookback windows,
and the anomaly baseline needs a mean and standard deviation, all of which
Spark computes with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse import config
from cdnpulse.functions import columns as C
from cdnpulse.operators import bandwidth as bw
from cdnpulse.session import work_dir


def _written(rows: DataFrame, name: str) -> DataFrame:
    """A small aggregate written to the work folder and read back, so the logs are parsed for it once."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bandwidth_forecast(
    requests: DataFrame,
    lookback: int | None = None,
    alpha: float = 0.2,
    horizon: int = 12,
    interval: int = config.WINDOW_SECONDS,
) -> DataFrame:
    """Next-hour edge bandwidth per customer, as of the last window in the data.

    Over the last `lookback` windows, by default all since the data begins (a
    window without edge traffic counts as zero), the level is an exponentially weighted mean of the five-minute
    rates (weight alpha on the newest) and the trend is the least-squares
    slope per window. The forecast for k windows ahead is level + k * trend;
    `forecast_bps` is the mean over the next `horizon` windows and
    `forecast_peak_bps` the largest of them, both floored at zero.
    """
    rates = bw.edge_traffic(requests).select(
        "ctime", "cid", (F.col("edge_bytes") * F.lit(8.0) / F.lit(interval)).alias("bps")
    )
    rates = _written(rates, "edge-rates")  # used twice below
    begin, last = rates.agg(F.min("ctime"), F.max("ctime")).collect()[0]
    if last is None:
        return requests.sparkSession.createDataFrame(
            [],
            "cid string, as_of bigint, active_windows bigint, level_bps double, trend_bps_per_window double, "
            "forecast_bps double, forecast_peak_bps double",
        )
    if lookback is None:
        lookback = (last - begin) // interval + 1
    first = last - (lookback - 1) * interval
    t = ((F.col("ctime") - F.lit(first)) / F.lit(interval)).cast("double")
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), F.lit(float(lookback - 1)) - t)
    sums = (
        rates.where(F.col("ctime") >= F.lit(first))
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("active_windows"),
            F.sum("bps").alias("s_y"),
            F.sum(t * F.col("bps")).alias("s_ty"),
            F.sum(weight * F.col("bps")).alias("s_wy"),
        )
    )
    n = float(lookback)
    t_mean = (n - 1.0) / 2.0
    s_tt = n * (n * n - 1.0) / 12.0 if lookback > 1 else 1.0
    weight_total = 1.0 - (1.0 - alpha) ** lookback
    slope = (F.col("s_ty") - F.lit(t_mean) * F.col("s_y")) / F.lit(s_tt)
    level = F.col("s_wy") / F.lit(weight_total)
    mean_ahead = (horizon + 1) / 2.0
    ahead = [level + slope * F.lit(float(k)) for k in (1, horizon)]
    return sums.select(
        "cid",
        F.lit(last + interval).cast("bigint").alias("as_of"),
        F.col("active_windows").cast("bigint"),
        level.alias("level_bps"),
        slope.alias("trend_bps_per_window"),
        F.greatest(level + slope * F.lit(mean_ahead), F.lit(0.0)).alias("forecast_bps"),
        F.greatest(F.greatest(*ahead), F.lit(0.0)).alias("forecast_peak_bps"),
    )


def traffic_anomaly_windows(
    requests: DataFrame,
    threshold: float = 3.0,
    pooled_windows: float = 3.0,
    interval: int = config.WINDOW_SECONDS,
) -> DataFrame:
    """Customer windows whose traffic or error rate departs from the customer's norm.

    Per customer, the norm is the mean and standard deviation, over its other
    windows, of log(1 + bytes) and of the error share (4xx/5xx responses per
    request). A window is flagged when either z-score reaches `threshold`
    in size (traffic up or down, errors up). The usual spread among customers counts
    like `pooled_windows` further windows. A customer's only window is never flagged.
    Windows without requests count as zero traffic from a customer's first one to the end of the
    data, so an outage is flagged while it goes on.
    """
    per_window = requests.groupBy("ctime", "cid").agg(
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(C.is_error(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("errors"),
    )
    per_window = _written(per_window, "customer-windows")  # used several times below
    last = per_window.agg(F.max("ctime")).first()[0]
    span = F.sequence(F.min("ctime"), F.lit(last).cast("bigint"), F.lit(interval).cast("bigint"))
    windows = per_window.groupBy("cid").agg(span.alias("span")).select(F.explode("span").alias("ctime"), "cid")
    per_window = windows.join(per_window, ["ctime", "cid"], "left").na.fill(0, ["bytes", "requests", "errors"])
    feats = per_window.withColumn("log_bytes", F.log1p(F.col("bytes").cast("double"))).withColumn(
        "error_share", F.col("errors") / F.greatest("requests", F.lit(1))
    )
    # Each window is judged against its customer's other windows, so a short history still has a norm.
    norms = feats.groupBy("cid").agg(
        F.count(F.lit(1)).alias("windows"),
        *[F.sum(c).alias(f"sum_{c}") for c in ("log_bytes", "error_share")],
        *[F.sum(F.pow(c, 2)).alias(f"squares_{c}") for c in ("log_bytes", "error_share")],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in ("log_bytes", "error_share")],
    )
    usual = norms.where("windows > 1").agg(
        *[F.percentile_approx(f"sd_{c}", 0.5).alias(c) for c in ("log_bytes", "error_share")]
    ).first()
    others = F.col("windows") - F.lit(1)

    def z_score(c: str):
        mean = (F.col(f"sum_{c}") - F.col(c)) / others
        squares = F.greatest(F.col(f"squares_{c}") - F.pow(c, 2) - others * F.pow(mean, 2), F.lit(0.0))
        spread = F.sqrt((squares + F.lit(pooled_windows * (usual[c] or 0.0) ** 2)) / (others + F.lit(pooled_windows)))
        away = F.when(F.abs(F.col(c) - mean) > 1e-9, F.col(c) - mean).otherwise(F.lit(0.0))
        return F.when(others > 0, away / F.greatest(spread, F.lit(1e-3))).otherwise(F.lit(0.0))

    scored = feats.join(norms, "cid").select(
        "ctime",
        "cid",
        "bytes",
        "requests",
        "errors",
        z_score("log_bytes").alias("z_bytes"),
        z_score("error_share").alias("z_errors"),
    )
    traffic = F.abs(F.col("z_bytes")) >= F.lit(threshold)
    errors = F.col("z_errors") >= F.lit(threshold)
    reason = F.concat_ws(
        ",",
        F.when(traffic & (F.col("z_bytes") > 0), F.lit("traffic_spike")),
        F.when(traffic & (F.col("z_bytes") < 0), F.lit("traffic_drop")),
        F.when(errors, F.lit("error_spike")),
    )
    return scored.where(traffic | errors).withColumn("reason", reason)
