"""Lookup tables that jobs join against, derived from the order system's configuration tables."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.items import normalize_sku
from quayside.operators import allow_list, geography, headers, partners, routing
from quayside.operators.allow_list import AllowList
from quayside.scaling.scratch import materialize
from quayside.scaling.sizing import build_lookup
from quayside.sources.tables import read_table


class Config:
    """Lazily built lookups. Each is broadcast if its source tables are small, and uses a shuffle join otherwise.

    ``read`` returns a configuration table by name. With ``reuse``, each lookup is materialized once, which
    benefits jobs that run many batches.
    """

    def __init__(self, read: Callable[[str], DataFrame], reuse: bool = False):
        self.table = cache(read)
        self._reuse = reuse

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, reuse: bool = False
    ) -> "Config":
        """Create a configuration that reads from ``<folder>/<table>.parquet``."""
        return cls(partial(read_table, spark, folder), reuse)

    def derive(self, build: Callable[..., DataFrame], *tables: str) -> DataFrame:
        """Create a lookup by applying ``build`` to the named tables."""
        build_fn = (
            (lambda *sources: materialize(build(*sources))) if self._reuse else build
        )
        return build_lookup(build_fn, *map(self.table, tables))

    def columns(self, table: str, *expressions: str) -> DataFrame:
        """Create a lookup by selecting SQL expressions from one table."""
        return build_lookup(lambda df: df.selectExpr(*expressions), self.table(table))

    @cached_property
    def folders(self) -> DataFrame:
        return self.derive(
            partners.partner_folders, "partners", "partner_formats", "format_details"
        )

    @cached_property
    def partner_names(self) -> DataFrame:
        return self.columns("partners", "id AS partner_id", "name AS partner_name")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.derive(partners.partner_accounts, "partners")

    @cached_property
    def header_variants(self) -> DataFrame:
        return self.derive(headers.header_variants, "format_details")

    @cached_property
    def gazetteer(self) -> geography.Gazetteer:
        return self._gazetteer(multiword=False)

    @cached_property
    def multiword_gazetteer(self) -> geography.Gazetteer:
        return self._gazetteer(multiword=True)

    @cached_property
    def state_ids(self) -> DataFrame:
        return self.derive(geography.state_ids, "states")

    @cached_property
    def excluded_states(self) -> DataFrame:
        return self.derive(routing.excluded_states, "states")

    @cached_property
    def allow_list(self) -> AllowList:
        return AllowList(
            self.derive(allow_list.restricted_partners, "allowed_skus"),
            self.derive(allow_list.listed_skus, "allowed_skus"),
        )

    @cached_property
    def folded_allow_list(self) -> AllowList:
        """The allow-list with sales-channel aliases normalized to base SKUs."""

        def list_base_skus(entries: DataFrame) -> DataFrame:
            return allow_list.listed_skus(
                entries.withColumn("sku", normalize_sku("sku"))
            )

        return self.allow_list._replace(
            skus=self.derive(list_base_skus, "allowed_skus")
        )

    def _gazetteer(self, multiword: bool) -> geography.Gazetteer:
        return geography.Gazetteer(
            self.derive(
                partial(geography.country_spellings, multiword=multiword),
                "countries",
                "states",
            ),
            self.derive(
                partial(geography.state_spellings, multiword=multiword), "states"
            ),
        )
