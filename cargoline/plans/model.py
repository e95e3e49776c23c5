"""The whole dimensional model: build it lazily, or refresh stored tables.

``lazy_marts`` returns the 17 marts as DataFrames over one staging frame, for
reports that need no stored copy. ``refresh_marts`` writes them to a table
store in dependency order, dimensions before facts, either replacing each
table or appending only rows whose key the table lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from cargoline.plans import dimensions as D
from cargoline.plans import facts as FX
from cargoline.sources.tables import TableStore

STAGING_TABLE = "stg_supply_chain"

# Dimensions built from staging alone, in build order.
DIMENSION_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_category": D.dim_category,
    "dim_department": D.dim_department,
    "dim_shipping_mode": D.dim_shipping_mode,
    "dim_delivery_status": D.dim_delivery_status,
    "dim_order_status": D.dim_order_status,
    "dim_payment": D.dim_payment,
    "dim_movement_type": D.dim_movement_type,
    "dim_warehouse": D.dim_warehouse,
    "dim_customer_geography": D.dim_customer_geography,
    "dim_customer": D.dim_customer,
    "dim_order_geography": D.dim_order_geography,
    "dim_product": D.dim_product,
    "dim_order": D.dim_order,
    "dim_date": D.dim_date,
}

FACT_NAMES = ["fact_order_item", "fact_shipping_performance", "fact_inventory_movement"]

MART_NAMES = list(DIMENSION_BUILDERS) + FACT_NAMES

# The key each mart appends by: its first column.
MART_KEYS: dict[str, str] = {
    "dim_category": "category_key",
    "dim_department": "department_key",
    "dim_shipping_mode": "shipping_mode_key",
    "dim_delivery_status": "delivery_status_key",
    "dim_order_status": "order_status_key",
    "dim_payment": "payment_key",
    "dim_movement_type": "movement_type_key",
    "dim_warehouse": "warehouse_key",
    "dim_customer_geography": "customer_geography_key",
    "dim_customer": "customer_key",
    "dim_order_geography": "order_geography_key",
    "dim_product": "product_key",
    "dim_order": "order_key",
    "dim_date": "date_key",
    "fact_order_item": "order_item_key",
    "fact_shipping_performance": "shipping_performance_key",
    "fact_inventory_movement": "inventory_movement_key",
}

# The calendar is regenerated in full on every refresh.
ALWAYS_REPLACED = {"dim_date"}


class LazyMarts(Mapping[str, DataFrame]):
    """The 17 marts of a full build over one staging frame, each defined on
    first use, so a report plans only the marts it reads."""

    def __init__(self, stg: DataFrame):
        self.stg = stg
        self._built: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        if name in DIMENSION_BUILDERS:
            return DIMENSION_BUILDERS[name](self.stg)
        if name == "fact_order_item":
            return FX.fact_order_item(self.stg, self["dim_product"])
        if name == "fact_shipping_performance":
            return FX.fact_shipping_performance(self.stg)
        if name == "fact_inventory_movement":
            return FX.fact_inventory_movement(
                self.stg, self["fact_order_item"], self["dim_product"], self["dim_warehouse"]
            )
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(MART_NAMES)

    def __len__(self) -> int:
        return len(MART_NAMES)


def lazy_marts(stg: DataFrame) -> LazyMarts:
    """All 17 marts as unevaluated DataFrames over ``stg`` (a full build)."""
    return LazyMarts(stg)


def write_mart(store: TableStore, name: str, rows: DataFrame, incremental: bool) -> DataFrame:
    """Write one mart: append unseen keys, or replace it in full."""
    if incremental and name not in ALWAYS_REPLACED:
        return store.insert_new_keys(name, rows, [MART_KEYS[name]])
    return store.overwrite(name, rows)


# Concurrent mart writes within one dependency level. Independent builds of
# small dimensions do not fill a cluster on their own; running a few at once
# keeps executors busy. Levels still run in order: dimensions, then facts.
DEFAULT_PARALLELISM = 4


def run_level(jobs: dict[str, Callable[[], DataFrame]], parallelism: int = DEFAULT_PARALLELISM) -> dict[str, DataFrame]:
    """Run independent jobs, ``parallelism`` at a time; returns their results by name."""
    if parallelism <= 1 or len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def refresh_marts(
    store: TableStore,
    stg: DataFrame,
    incremental: bool = True,
    names: list[str] | None = None,
    calendar: DataFrame | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
) -> dict[str, DataFrame]:
    """Write the marts from ``stg`` into ``store``, dimensions before facts.

    Facts look their keys up in the stored dimensions, so an incremental run
    resolves new lines against members written by earlier runs as well.
    ``calendar`` replaces the calendar built from ``stg`` when given, for
    runs whose ``stg`` holds only the changed rows. Rerunning with unchanged
    staging adds nothing. Marts of one level are written ``parallelism`` at
    a time; a failure in any of them fails the refresh before the next level.
    """
    wanted = MART_NAMES if names is None else names

    def dimension(name: str) -> Callable[[], DataFrame]:
        def job() -> DataFrame:
            if name == "dim_date" and calendar is not None:
                rows = calendar
            else:
                rows = DIMENSION_BUILDERS[name](stg)
            return write_mart(store, name, rows, incremental)

        return job

    def order_items() -> DataFrame:
        rows = FX.fact_order_item(stg, store.read("dim_product"))
        return write_mart(store, "fact_order_item", rows, incremental)

    def shipping() -> DataFrame:
        return write_mart(store, "fact_shipping_performance", FX.fact_shipping_performance(stg), incremental)

    def movements() -> DataFrame:
        rows = FX.fact_inventory_movement(
            stg, store.read("fact_order_item"), store.read("dim_product"), store.read("dim_warehouse")
        )
        return write_mart(store, "fact_inventory_movement", rows, incremental)

    levels: list[dict[str, Callable[[], DataFrame]]] = [
        {name: dimension(name) for name in DIMENSION_BUILDERS if name in wanted},
        {
            name: job
            for name, job in (("fact_order_item", order_items), ("fact_shipping_performance", shipping))
            if name in wanted
        },
        {"fact_inventory_movement": movements} if "fact_inventory_movement" in wanted else {},
    ]
    out: dict[str, DataFrame] = {}
    for level in levels:
        out.update(run_level(level, parallelism))
    return out


def stored_marts(store: TableStore) -> dict[str, DataFrame]:
    """The 17 marts as stored."""
    return {name: store.read(name) for name in MART_NAMES}
