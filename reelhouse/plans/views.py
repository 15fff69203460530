"""Query warehouse tables by name with Spark SQL, without running a server."""

from reelhouse.model.tables import ERROR_LOG, RUN_LEDGER, WAREHOUSE
from reelhouse.plans.run_log import run_errors, run_records
from reelhouse.sources.store import TableStore


def register_views(store: TableStore) -> list[str]:
    """Register the 16 tables as temporary views in the store's session, and return their names.

    The views are pinned to the latest snapshot, so queries never see a partial load. Call again to refresh them.
    """
    snapshot = TableStore(store.spark, store.root)
    views = {table.name: snapshot.read(table) for table in WAREHOUSE}
    views |= {
        RUN_LEDGER.name: run_records(snapshot),
        ERROR_LOG.name: run_errors(snapshot),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
