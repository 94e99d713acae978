"""Lazily built inputs shared by every report.

``TransferData(spark, data_dir)`` reads the raw tables of one data folder
with their declared schemas and derives the curated views on demand.  Every
attribute is a lazy DataFrame; nothing runs until a caller acts on a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.operators import curated, messages, pricing
from bridgeflow.operators.dimensions import chain_aliases, checked_broadcast
from bridgeflow.session import ensure_checkpoint_dir
from bridgeflow.sources.files import read_raw, read_stored


_BUCKETS: dict[tuple, int] = {}


class TransferData:
    def __init__(self, spark: SparkSession, data_dir: str, price_bucket_seconds: int | None = None,
                 curated_table: str | None = None):
        """``curated_table``: a stored curated transfer table (as written by
        ``write_curated``) to use instead of curating the raw transfers; its
        ``block_day`` partitions let time-bounded reports skip the rest."""
        self.spark = spark
        self.data_dir = data_dir
        self._price_bucket_seconds = price_bucket_seconds
        self.curated_table = curated_table

    @cached_property
    def price_bucket_seconds(self) -> int:
        """Time bucket of the as-of price join, sized from the raw feed unless given."""
        if self._price_bucket_seconds:
            return self._price_bucket_seconds
        key = (self.spark.sparkContext.applicationId, self.data_dir)
        if key not in _BUCKETS:
            _BUCKETS[key] = pricing.bucket_seconds_for(self.raw_transfers)
        return _BUCKETS[key]

    # raw tables -----------------------------------------------------------
    @cached_property
    def chains(self) -> DataFrame:
        return checked_broadcast(read_raw(self.spark, self.data_dir, "chains"),
                                 cache_key=(self.data_dir, "chains"))

    @cached_property
    def tokens(self) -> DataFrame:
        return checked_broadcast(read_raw(self.spark, self.data_dir, "tokens"),
                                 cache_key=(self.data_dir, "tokens"))

    @cached_property
    def raw_transfers(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "token_transfers")

    @cached_property
    def raw_events(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "message_events")

    @cached_property
    def raw_prices(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "token_prices")

    # derived views --------------------------------------------------------
    @cached_property
    def aliases(self) -> DataFrame:
        return checked_broadcast(chain_aliases(self.chains), cache_key=(self.data_dir, "chain_aliases"))

    @cached_property
    def resolved_transfers(self) -> DataFrame:
        return curated.resolve_transfers(curated.current_transfers(self.raw_transfers), self.aliases, self.tokens)

    @cached_property
    def valid_transfers(self) -> DataFrame:
        if self.curated_table:
            return read_stored(self.spark, self.curated_table, curated.STORED_SCHEMA).select(
                *curated.CURATED_COLUMNS, *curated.EXTRA_COLUMNS)
        return curated.valid_transfers(self.resolved_transfers)

    @cached_property
    def quarantine(self) -> DataFrame:
        return curated.quarantine_transfers(self.resolved_transfers)

    @cached_property
    def clean_prices(self) -> DataFrame:
        return pricing.clean_prices(self.raw_prices, self.tokens)

    @cached_property
    def valued_transfers(self) -> DataFrame:
        return pricing.value_transfers(self.valid_transfers, self.clean_prices, self.price_bucket_seconds)

    @cached_property
    def kept_events(self) -> DataFrame:
        return messages.kept_events(self.raw_events, self.aliases)

    def materialize(self, names: list[str]) -> None:
        """Compute the named views once and keep them in the checkpoint folder.

        Later uses read the stored rows instead of re-reading raw tables.
        ``valid_transfers`` is derived from ``valued_transfers`` when both are
        asked for, so the raw transfers are read once.
        """
        ensure_checkpoint_dir(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        if "valued_transfers" in names and "valid_transfers" not in names:
            valued = self.__dict__["valued_transfers"]
            self.__dict__["valid_transfers"] = valued.select(*curated.CURATED_COLUMNS, *curated.EXTRA_COLUMNS)
