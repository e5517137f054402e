"""Hash-based assignment of sensors to shards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_shard_id(num_shards: int, *key_columns: Column | str) -> Column:
    """Return the shard id for ``key_columns`` (default ``sensor_id``). Matches Spark's ``bucketBy`` bucket id."""
    return F.pmod(F.hash(*key_columns or ["sensor_id"]), F.lit(num_shards))
