"""Sample-based skew detection, used by other operators to spread hot keys across tasks.

Sampling only affects how work is partitioned, never the result: every row is processed
regardless of what the sample contains.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    min_by,
    rand,
    struct,
    xxhash64,
)

from tillwise.functions.columns import fingerprint
from tillwise.operators.series import explode_range
from tillwise.session import get_shuffle_partitions

# Session config key for the maximum fraction of rows to sample.
SAMPLE_FRACTION_CONF = "spark.tillwise.probeShare"
_DEFAULT_SAMPLE_FRACTION = "0.001"

# Rows sampled per shuffle partition. A value sampled this often would fill a partition, so it counts as hot.
HOT_KEY_SAMPLE_THRESHOLD = 4
_MIN_DRAWS, _MAX_DRAWS = 255, 65_535
# No value outside the 1,000 most frequent can account for more than 0.1% of the rows.
_MAX_HOT_VALUES = 1000
_FINGERPRINT = "_fingerprint"


def sample_rows(rows: DataFrame, fraction: float, files: int) -> DataFrame:
    """Sample each row with probability ``fraction``. For a single-table input, read only about ``files`` files.

    ``DataFrame.sample`` would read every file. Here files are selected with a probability weighted by size, and the
    row sampling rate is scaled to compensate. Spark prunes the other files from the listing, so they get no tasks.
    """
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    if (
        leaves.size() > 1
        or plan.metadataOutput().isEmpty()
        or len(rows._jdf.inputFiles()) <= files
    ):
        return rows.sample(fraction, seed=0)
    file_metadata = rows.metadataColumn("_metadata")
    table_bytes = int(leaves.head().stats().sizeInBytes())
    file_probability = least(
        greatest(file_metadata["file_size"] * (files / table_bytes), lit(fraction)),
        lit(1.0),
    )
    normalized_hash = xxhash64(file_metadata["file_path"]) / 2.0**64 + 0.5
    return rows.filter(normalized_hash <= file_probability).filter(
        rand(seed=0) * file_probability < fraction
    )


class RowSample:
    """A uniform sample of at most 65,535 rows from a DataFrame. Creating one triggers a Spark job.

    The sample is collected to the driver, so later reads and task retries all see the same rows.
    """

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        target_size = min(
            max(
                HOT_KEY_SAMPLE_THRESHOLD * get_shuffle_partitions(self._spark),
                _MIN_DRAWS,
            ),
            _MAX_DRAWS,
        )
        self._drawn = (
            sample_rows(
                rows,
                float(
                    self._spark.conf.get(SAMPLE_FRACTION_CONF, _DEFAULT_SAMPLE_FRACTION)
                ),
                files=target_size,
            )
            .select(struct("*").alias("row"), rand(seed=1).alias("lot"))
            .groupBy(floor(col("lot") * target_size))
            .agg(min_by("row", "lot").alias("row"))
            .select("row.*")
            .withColumn(_FINGERPRINT, fingerprint(rows.columns))
            .toArrow()
        )

    def rows(self) -> DataFrame:
        return self._spark.createDataFrame(
            self._drawn.drop_columns(_FINGERPRINT), self._schema
        ).coalesce(1)

    def size(self) -> int:
        return self._drawn.num_rows

    def hot_fingerprints(self, columns: Sequence[str] | None = None) -> list[int]:
        """Return the hashes of the full rows, or of the values in ``columns``, that reach the hot key threshold."""
        uses_all_columns = columns is None or list(columns) == self._schema.names
        hashes = (
            self._drawn[_FINGERPRINT]
            if uses_all_columns
            else self.rows().select(fingerprint(columns)).toArrow()[0]
        )
        hash_counts = Counter(hashes.to_pylist())
        return [
            value
            for value, count in hash_counts.most_common(_MAX_HOT_VALUES)
            if count >= HOT_KEY_SAMPLE_THRESHOLD
        ]


class HotKeys:
    """The hot values of the given key columns, including null. The input is sampled once, on first use."""

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows, self._keys = rows, keys
        self._probe = cache(lambda: RowSample(rows.select(*keys)))

    def only(self, *keys: str) -> "HotKeys":
        """Return the hot values for a subset of the key columns, reusing the same sample."""
        subset = HotKeys(self._rows, *keys)
        subset._probe = self._probe
        return subset

    def exist(self) -> bool:
        return bool(self._fingerprints)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true when a row's ``keys`` match a hot value."""
        return fingerprint(keys).isin(self._fingerprints)

    @cached_property
    def _fingerprints(self) -> list[int]:
        return self._probe().hot_fingerprints(self._keys)


class DuplicateCompactor:
    """Collapses heavily duplicated rows, which no partition key could spread across tasks.

    In :attr:`folded`, ``copies`` is the number of input rows each row represents. All other rows, including
    infrequent duplicates, pass through without a shuffle and with ``copies`` set to 1.
    """

    def __init__(self, rows: DataFrame):
        self.probe = RowSample(rows)
        self.folded = rows.withColumn("copies", lit(1).cast("long"))
        self._hot = self.probe.hot_fingerprints()
        if self._hot:
            is_hot = fingerprint(rows.columns).isin(self._hot)
            hot_counts_df = (
                rows.filter(is_hot)
                .groupBy(*rows.columns)
                .agg(F.count("*").alias("copies"))
            )
            self.folded = self.folded.filter(~is_hot).unionByName(hot_counts_df)

    def unfold(self, rows: DataFrame) -> DataFrame:
        """Expand each row derived from :attr:`folded` into ``copies`` rows, numbered from 1 in ``copy``."""
        return (
            explode_range(rows, "copies", "copy")
            if self._hot
            else rows.withColumn("copy", lit(1))
        )
