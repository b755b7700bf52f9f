"""Scale a job's shuffle partition count to its input size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def shuffles_sized_for(scan: DataFrame) -> Iterator[None]:
    """Temporarily set the session's shuffle partitions to at least the partition count of ``scan``.

    Spark partitions input files by size but uses a fixed number of shuffle partitions, so each
    would otherwise grow with the input. A higher configured value is kept, and adaptive query
    execution still coalesces small partitions.
    """
    conf = scan.sparkSession.conf
    original_partitions = int(conf.get(_SHUFFLE_PARTITIONS_KEY))
    conf.set(
        _SHUFFLE_PARTITIONS_KEY, max(original_partitions, scan.rdd.getNumPartitions())
    )
    try:
        yield
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
