"""Skew-aware joins of per-group aggregates back onto their rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions

_BYTES_PER_FIELD = 8
_SALTS_PER_PARTITION = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(
                f"The size of the nested column {field.name} cannot be measured."
            )
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


class Lookup:
    """A keyed lookup table, materialized once with size metrics collected during the write.

    If its uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling
    the other side. Joining directly to an aggregate would not allow that, since its size is unknown until the rows
    are already shuffled. When shuffling is very expensive, ``broadcast_up_to`` raises the threshold to that many
    bytes, unless broadcasts are disabled for the session.

    Otherwise both sides are shuffled. ``weight`` names a column holding the row count per key, which is used to salt
    keys that would overload a partition. Without it, skew handling is left to adaptive query execution (AQE).
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        broadcast_up_to: int = 0,
    ):
        self.keys = list(keys)
        self._weight = F.col(weight) if weight else F.lit(0)
        self.table, metrics = materialize_with_metrics(
            df,
            size=F.sum(_estimate_row_bytes(df.schema)),
            rows=F.sum(self._weight),
            hottest=F.max(self._weight),
        )
        spark = df.sparkSession
        self.size_in_bytes: int = metrics["size"] or 0
        threshold = get_broadcast_threshold(spark)
        self._fits_broadcast = threshold >= 0 and self.size_in_bytes <= max(
            threshold, broadcast_up_to
        )
        self.join_side = self.table.hint(
            "broadcast" if self._fits_broadcast else "merge"
        )
        self._rows_per_salt = (metrics["rows"] or 0) // (
            _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        ) + 1
        self._has_hot_keys = (metrics["hottest"] or 0) > self._rows_per_salt

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table using null-safe key equality."""
        if self._fits_broadcast or not self._has_hot_keys:
            return join_null_safe(df, self.join_side, self.keys, how)

        # Salting by input partition is deterministic across task retries and spreads even identical rows.
        salted_df = self._with_salt(
            df, lambda num_salts: F.spark_partition_id() % num_salts
        )
        replicated_df = self._with_salt(
            self.table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        key_hash = F.xxhash64(*self.keys)
        # Only a few keys per shuffle partition can exceed this threshold, so the broadcast does not grow with the data.
        hot_keys = (
            self.table.filter(self._weight > self._rows_per_salt)
            .groupBy(key_hash.alias("_hot_key"))
            .agg(F.ceil(F.max(self._weight) / self._rows_per_salt).alias("_salts"))
        )
        joined_df = df.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        )
        return joined_df.select(
            *df.columns, salt_fn(F.coalesce("_salts", F.lit(1))).alias("_salt")
        )
