"""Reading the three tables straight from the site's relational database.

Serial keys are split into parallel ranges by Spark's JDBC partitioning
(``column``/bounds/``numPartitions``); UUID keys, which have no numeric range,
are split by their leading hexadecimal digit into ``predicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import PRODUCTS, REVIEWS, USERS


_COLUMNS = {"users": USERS, "products": PRODUCTS, "reviews": REVIEWS}
_SERIAL_KEYS = {"products": "product_id", "reviews": "review_id"}


def uuid_range_predicates(column: str, splits: int = 16) -> list[str]:
    """WHERE clauses that cover every UUID exactly once in ``splits`` equal ranges.

    Bounds are whole UUIDs, so they compare with a text column and with a column
    of the database's UUID type. NULL keys fall into the first clause.
    """
    bounds = [f"'{i * 2**32 // splits:08x}-0000-0000-0000-000000000000'" for i in range(1, splits)]
    if not bounds:
        return ["1 = 1"]
    middle = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *middle, f"{column} >= {bounds[-1]}"]


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
              num_partitions: int = 16, lower_bound: int | None = None,
              upper_bound: int | None = None) -> DataFrame:
    """Read ``users``, ``products`` or ``reviews`` in parallel key ranges.

    The serial tables are split between the given key bounds, or else between
    their smallest and largest key, which one query fetches first; rows outside
    the bounds are still read, by the first and last partitions. Only the
    declared columns are selected.
    """
    schema = _COLUMNS[name]
    query = "(SELECT {} FROM {}) AS t".format(", ".join(f.name for f in schema.fields), name)
    if name in _SERIAL_KEYS:
        key = _SERIAL_KEYS[name]
        if lower_bound is None or upper_bound is None:
            ends = spark.read.jdbc(url, f"(SELECT min({key}) AS low, max({key}) AS high FROM {name}) AS t",
                                   properties=properties).first()
            lower_bound, upper_bound = ends[0] or 0, ends[1] or 0
        df = spark.read.jdbc(url, query, column=key, lowerBound=lower_bound, upperBound=upper_bound + 1,
                             numPartitions=num_partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, query, predicates=uuid_range_predicates("user_id", num_partitions),
                             properties=properties)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
