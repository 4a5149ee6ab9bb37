"""Shared intermediate datasets of the reports.

``Datasets`` wraps a :class:`~cartwheel.sources.TableSet` and builds each
intermediate once (valid orders, priced items, order values, ...). With
``persist=True`` valid orders and order values are cached, which is what a job
that runs several reports over one snapshot wants; priced units, one row per
basket element, are cheaper to derive again than to keep. The cache is recomputed
from lineage if an executor is lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cartwheel.operators import audience, campaigns, sales
from cartwheel.operators.materialize import cut_lineage
from cartwheel.sources.tables import TableSet


class Datasets:
    def __init__(self, tables: TableSet, persist: bool = False):
        self.tables = tables
        self._persist = persist
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def valid_orders(self) -> DataFrame:
        return self._keep(sales.valid_orders(self.tables.shop_orders, self.tables.user_actions))

    @cached_property
    def catalog(self) -> DataFrame:
        return sales.catalog(self.tables.products, self.tables.reduced_vat_names)

    @cached_property
    def items(self) -> DataFrame:
        """Priced units of valid orders."""
        return sales.order_items(self.valid_orders, self.tables.products)

    @cached_property
    def taxed_items(self) -> DataFrame:
        """Priced units of valid orders with vat_rate and unit_tax."""
        return sales.order_items(self.valid_orders, self.catalog)

    @cached_property
    def order_values(self) -> DataFrame:
        return self._keep(sales.order_value(self.items))

    @cached_property
    def first_day_orders(self) -> DataFrame:
        return audience.first_day_orders(self.tables.user_actions)

    @cached_property
    def member_orders(self) -> DataFrame:
        """Orders in the log of campaign members, written once for all readers."""
        return cut_lineage(campaigns.member_orders(self.tables.campaign_members, self.tables.user_actions))

    @cached_property
    def member_order_values(self) -> DataFrame:
        """Values of the orders that campaign members bought."""
        return campaigns.bought_order_values(self.member_orders, self.tables.shop_orders, self.tables.products)
