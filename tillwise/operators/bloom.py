"""Filter a large table by a key set too large to broadcast, using Spark's runtime Bloom filter.

A key takes about 40 bytes per executor in a hash table, but only one in a Bloom filter. Spark pushes the filter
down to the scan of a join's large side, so only rows that are likely to match are shuffled. By default it does
so for at most 10 MB of keys. This module counts the keys and sizes the filter accordingly.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwise.session import (
    BROADCAST_THRESHOLD_CONF,
    temporary_settings,
    get_tiny_table_threshold,
)
from tillwise.sources.scratch import materialize, release

# These give a false positive rate of about 2% and a maximum filter size of 64 MB.
BITS_PER_KEY = 8
MAX_KEYS = 64_000_000
_BLOOM_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"
# The filter size is a session-wide setting, so access must be serialized across threads.
_sizing_lock = threading.Lock()


def filter_by_keys(
    rows: DataFrame, key: Column, wanted: DataFrame, max_keys: int = MAX_KEYS
) -> DataFrame:
    """Materialize and return the ``rows`` whose ``key`` is in the single-column DataFrame ``wanted``.

    Returns ``rows`` unchanged if there are more than ``max_keys`` keys.
    """
    wanted = materialize(wanted)
    key_count = wanted.count()
    if key_count <= max_keys:
        with filtered_semi_join(rows, key, wanted, key_count) as matched:
            rows = materialize(matched)
    release(wanted)
    return rows


@contextmanager
def filtered_semi_join(
    rows: DataFrame, key: Column, wanted: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Yield a semi join of ``rows`` with the ``count`` BIGINT keys in ``wanted``.

    The Bloom filter applies only if the join is executed inside the ``with`` block.
    """
    num_items, (key_name,) = max(count, 1), wanted.columns
    bloom_conf = {
        "enabled": "true",
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": "1p",
        **dict.fromkeys(("expectedNumItems", "maxNumItems"), num_items),
        **dict.fromkeys(("numBits", "maxNumBits"), BITS_PER_KEY * num_items),
    }
    # Spark builds a Bloom filter only if the creation side has a predicate, so add one that every key satisfies.
    creation_side = wanted.filter(col(key_name) >= -(2**63))
    # Spark also skips the filter if that side can be broadcast, so lower the broadcast threshold.
    spark = rows.sparkSession
    settings = {
        f"{_BLOOM_CONF_PREFIX}.{option}": str(bloom_conf[option])
        for option in bloom_conf
    }
    with _sizing_lock, temporary_settings(
        spark,
        settings | {BROADCAST_THRESHOLD_CONF: str(get_tiny_table_threshold(spark))},
    ):
        yield rows.join(creation_side, key == col(key_name), "left_semi")
