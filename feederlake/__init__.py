"""feederlake: fleet analytics for feeder meters and prepaid meters on Apache Spark.

The package turns raw multi-vendor meter messages into a de-duplicated readings
table and computes, for a whole fleet at once, 15-minute and daily rollups,
data acquisition rates (DAR), gaps, uptime, live status, regulator compliance
reports and prepaid usage, credit and balance ledgers.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
the whole plan: filters reach the Parquet scan, shuffles happen only on the
keys an operator groups or joins by, and nothing is collected to the driver.
"""

__version__ = "0.1.0"
