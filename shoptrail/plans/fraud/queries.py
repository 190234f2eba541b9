"""Queries that detect abusive users, fraud rings and spikes in the ad log, and recompute clicks without them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import ads
from shoptrail.plans.ads.queries import unbanned_clicks
from shoptrail.sinks.journal import JournalStore
from shoptrail.sinks.tables import TableSpec, Load
from shoptrail.sources import schemas
from shoptrail.sources.shop import Shop
from shoptrail.workspace import materialize

PLAIN_BLACKLIST = TableSpec(
    schemas.BLACKLIST, schemas.SCHEMAS[schemas.BLACKLIST], keys=("user_id",)
)
