"""cdnpulse: CDN access-log analytics on Spark DataFrames.

Landing log lines become a typed request table; per customer and five-minute
window the jobs report bandwidth, cache misses and errors by tier, top URLs and
client addresses, object sizes, and traffic by region and ISP, and keep monthly
report tables current as a batch backfill or a stream.
"""

__version__ = "0.1.0"
