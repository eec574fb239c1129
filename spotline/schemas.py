"""Feed schemas and the partner's fixed constants."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import types as T

# The 11 feed columns of a delivery CSV, in the declared order.
FEED_COLUMNS = (
    "advertiser",
    "dma",
    "dma_code",
    "hour",
    "date",
    "daypart",
    "day_of_week",
    "network",
    "insertion_order",
    "edi_order_number",
    "impressions",
)

# Declared type of each feed column (integers are 64-bit).
FEED_TYPES = {
    "advertiser": T.StringType(),
    "dma": T.StringType(),
    "dma_code": T.LongType(),
    "hour": T.StringType(),
    "date": T.DateType(),
    "daypart": T.StringType(),
    "day_of_week": T.StringType(),
    "network": T.StringType(),
    "insertion_order": T.StringType(),
    "edi_order_number": T.LongType(),
    "impressions": T.LongType(),
}

FEED_SCHEMA = T.StructType([T.StructField(c, FEED_TYPES[c], True) for c in FEED_COLUMNS])

INTEGER_COLUMNS = ("dma_code", "edi_order_number", "impressions")
DATE_COLUMNS = ("date",)

# Staging = feed columns plus the file the row came from and the load (scan) time.
STAGING_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("insertion_datetime", T.TimestampType(), True),
    ]
)
STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

# The fact: feed columns plus load lineage.
FACT_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [
        T.StructField("bq_insertion_time", T.TimestampType(), True),
        T.StructField("dag_id", T.StringType(), True),
        T.StructField("dag_run_id", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Partner-level constants of the feed.
PARTNER = "Spectrum"
PRODUCT = "Spectrum MVPD"
CHECK_NAME = "MVPD SPECTRUM DMA"
DAG_ID = "impression_feed_daily"
# The partner delivered line item 10477531 under a wrong ID; 10542873 is the correct one.
WRONG_LINE_ITEM = 10477531
CORRECT_LINE_ITEM = 10542873
# Network label for feed names with no canonical mapping.
UNKNOWN_NETWORK = "Unknown"


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one load run; one timestamp is used for the whole run."""

    run_time: datetime
    dag_id: str | None = DAG_ID
    dag_run_id: str | None = None


@dataclass(frozen=True)
class Remap:
    """A one-value ID correction applied after each refresh."""

    old: int = WRONG_LINE_ITEM
    new: int = CORRECT_LINE_ITEM


DEFAULT_REMAP = Remap()
