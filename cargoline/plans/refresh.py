"""Whole-pipeline refreshes: staging merges, incremental and full mart
builds, the gated batch refresh and the medallion load.

Staging and the marts live in a ``TableStore``. Marts are insert-only: a
refresh appends rows whose key the table lacks, so updates reach staging but
not the marts (a full refresh rebuilds them). Because every mart key is a
hash of the attributes that define its row, candidates for an incremental
refresh are computed from the changed staging rows only and looked up in the
stored dimensions; rows of unchanged keys are never recomputed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoline.operators import quality as Q
from cargoline.operators.relational import first_per_key, split_null_keys
from cargoline.plans import quality as QA
from cargoline.plans.dimensions import dim_date
from cargoline.plans.model import MART_NAMES, STAGING_TABLE, refresh_marts, stored_marts
from cargoline.plans.staging import stage_raw
from cargoline.sources.tables import TableStore

REJECTS_TABLE = "stg_supply_chain_rejects"
#: Every merged batch, one version each; the marts are refreshed from them.
CHANGES_TABLE = "stg_supply_chain_changes"
#: The last version of the changes that all marts hold.
REFRESHED_TABLE = "mart_refreshes"

log_of_steps = logging.getLogger(__name__)


@dataclass
class MergeResult:
    staging: DataFrame
    changes: DataFrame
    rejects: DataFrame


def first_by_columns(rows: DataFrame, key: str) -> DataFrame:
    """One row per key: the first by its columns, left to right, nulls last."""
    return first_per_key(rows, [key], [c for c in rows.columns if c != key])


def merge_into_staging(store: TableStore, batch: DataFrame, key: str = "order_item_id") -> MergeResult:
    """Upsert staged batch rows into the stored staging table by ``key``.

    Rows without a key are set aside in a rejects table, unless it holds them
    already. The batch is cleaned and stored once. Exact repeats collapse, and
    among differing rows with one key the first by its columns is kept, nulls
    last. Stored rows with other keys, including repeated rows and rows
    without a key, stay unchanged; nothing is deleted. Merging the same batch
    again changes nothing. Only the parts of staging that hold keys of the
    batch are read and rewritten.
    """
    keyed, unkeyed = split_null_keys(batch, key)
    changes = store.overwrite(CHANGES_TABLE, first_by_columns(keyed, key))
    known = store.read(REJECTS_TABLE) if store.exists(REJECTS_TABLE) else unkeyed.limit(0)
    rejects = store.append(REJECTS_TABLE, unkeyed.exceptAll(known))
    return MergeResult(staging=store.merge(STAGING_TABLE, changes, key), changes=changes, rejects=rejects)


def _record_refresh(store: TableStore, version: int) -> None:
    store.overwrite(REFRESHED_TABLE, store.spark.range(version, version + 1).toDF("changes_version"))


def _last_change(store: TableStore) -> int:
    return max((v.number for v in store.versions(CHANGES_TABLE)), default=0)


def refresh_from_changes(store: TableStore, staged: bool = False, key: str = "order_item_id") -> dict[str, DataFrame]:
    """Carry every batch that the marts lack into them, oldest first; returns the marts.

    A batch counts as carried once all marts have taken its rows, which is
    recorded in one small table. If a refresh stops halfway, in staging or
    between two marts, call this before merging the next batch: it starts with
    the failed one again, and merging and adding unseen keys change nothing
    where they were done before. ``staged`` tells that staging holds them all.
    """
    done = store.read(REFRESHED_TABLE).first()[0] if store.exists(REFRESHED_TABLE) else 0
    for version in store.versions(CHANGES_TABLE):
        if version.number > done:
            changes = store.spark.read.parquet(version.folder)
            staging = store.read(STAGING_TABLE) if staged else store.merge(STAGING_TABLE, changes, key)
            refresh_marts(store, changes, incremental=True, calendar=dim_date(staging))
            _record_refresh(store, version.number)
    return stored_marts(store)


def merge_and_refresh(store: TableStore, batch: DataFrame) -> dict[str, DataFrame]:
    """Merge staged rows into staging and add their unseen keys to the marts, after whatever an earlier refresh left undone."""
    refresh_from_changes(store)
    merge_into_staging(store, batch)
    return refresh_from_changes(store, staged=True)


def build_staging(store: TableStore, raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Replace the staging table with the cleaned raw rows, one for one."""
    return store.overwrite(STAGING_TABLE, stage_raw(raw, lenient=lenient))


def initial_build(store: TableStore, raw: DataFrame) -> dict[str, DataFrame]:
    """First run: staging from the whole raw table, then every mart."""
    stg = build_staging(store, raw)
    return refresh_marts(store, stg, incremental=True)


def incremental_refresh(store: TableStore, batch_raw: DataFrame) -> dict[str, DataFrame]:
    """Merge a later raw batch into staging and append unseen mart keys.

    Mart candidates come from the merged batch rows only; the calendar is
    regenerated from the whole merged staging. Batches of earlier refreshes
    that failed are carried into the marts first.
    """
    return merge_and_refresh(store, stage_raw(batch_raw))


def full_refresh(store: TableStore) -> dict[str, DataFrame]:
    """Rebuild every mart from the stored staging, replacing the old tables."""
    marts = refresh_marts(store, store.read(STAGING_TABLE), incremental=False)
    _record_refresh(store, _last_change(store))
    return marts


def expire_versions(store: TableStore) -> DataFrame:
    """Delete the data of staging and the marts that refreshes have superseded.

    One row per table: its rows, the data files removed, and superseded files
    still there (those of other runs, which only they may delete).
    """
    parts = []
    for name in [STAGING_TABLE, *MART_NAMES]:
        removed = store.expire(name)
        parts.append(store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(removed).cast("long").alias("files_removed"),
            F.lit(sum(store.superseded(name).values())).cast("long").alias("files_stale")))
    return Q.union_all(parts)


STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)

class RefreshError(Exception):
    """Raised for a gated refresh of which a step failed."""


def gated_refresh(store: TableStore, raw: DataFrame, raw_name: str = "order_feed") -> list[tuple[str, str, int | None]]:
    """Check raw, build staging, test it, build the marts, test them.

    A failed step stops the rest: later steps are skipped and write nothing.
    Check and test steps fail when any assertion fails and report how many
    failed; build steps fail when they raise. Marts written before their
    tests fail stay written. Returns one (step, status, failures) per step;
    ``require_complete`` makes a scheduled run fail with them.
    """
    def check_raw() -> None:
        Q.require_passing(Q.check_not_empty(raw, raw_name).withColumn("failures", (~F.col("passed")).cast("int")))

    steps = {
        "check_raw": check_raw,
        "build_staging": lambda: build_staging(store, raw),
        "test_staging": lambda: Q.require_passing(QA.staging_quality_report(store.read(STAGING_TABLE))),
        "build_marts": lambda: refresh_marts(store, store.read(STAGING_TABLE), incremental=True),
        "test_marts": lambda: Q.require_passing(QA.mart_quality_report(stored_marts(store))),
    }
    log: list[tuple[str, str, int | None]] = []
    for step, run in steps.items():
        builds = step.startswith("build")
        if any(status == "failed" for _, status, _ in log):
            log.append((step, "skipped", None))
            continue
        try:
            run()
            log.append((step, "passed", None if builds else 0))
        except Q.QualityError as error:
            log_of_steps.error("%s: %s", step, error)
            log.append((step, "failed", error.failures))
        except Exception:
            if not builds:
                raise
            log_of_steps.exception("%s failed", step)
            log.append((step, "failed", None))
    return log


def require_complete(log: list[tuple[str, str, int | None]]) -> None:
    """Fail the run unless every step of a gated refresh has passed."""
    failed = [f"{step}: {failures or 'error'}" for step, status, failures in log if status == "failed"]
    if failed:
        raise RefreshError("; ".join(failed))


BRONZE_TABLE = "bronze_supply_chain"
RAW_TABLE = "raw_supply_chain"
RAW_BATCH_TABLE = "raw_supply_chain_batch"
RAW_REJECTS_TABLE = "raw_supply_chain_rejects"


def medallion_refresh(store: TableStore, bronze_rows: DataFrame, key: str = "Order_Item_Id") -> DataFrame:
    """Overwrite bronze with newly loaded rows, upsert them into the raw
    warehouse table by ``key``, then rebuild staging in full (lenient
    dates) and refresh every mart insert-only. Rows without a key cannot be
    upserted and are set aside in a table of their own. Runs no tests.

    Returns each written table with its row count.
    """
    bronze = store.overwrite(BRONZE_TABLE, bronze_rows)
    keyed, unkeyed = split_null_keys(bronze, key)
    store.overwrite(RAW_REJECTS_TABLE, unkeyed)
    batch = store.overwrite(RAW_BATCH_TABLE, first_by_columns(keyed, key))
    raw = store.merge(RAW_TABLE, batch, key)
    stg = build_staging(store, raw, lenient=True)
    refresh_marts(store, stg, incremental=True)
    tables = [BRONZE_TABLE, RAW_TABLE, RAW_REJECTS_TABLE, STAGING_TABLE, *MART_NAMES]
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return Q.union_all(parts)
