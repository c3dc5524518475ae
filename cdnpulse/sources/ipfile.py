"""The IP-location file: `a.b.c.d/len,country,province,city,isp` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ip_file(spark: SparkSession, path: str) -> DataFrame:
    """The file as rows `(line_no, line)`.

    `line_no` increases along the file (file splits are read in offset order),
    which is all that "the later duplicate wins" needs; it is not contiguous.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
