"""Store per-app author sketches for each load, so that distinct counts do not need to rescan reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.sketches import author_sketches
from plaudit.sources.tables import Table


def append_author_sketches(sketch_table: Table, reviews: DataFrame, load: int) -> None:
    """Append one load's sketches to the table queried by ``distinct_authors``."""
    sketch_table.put(author_sketches(reviews).withColumn("load", F.lit(load)), load)
