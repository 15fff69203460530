"""Upsert small batches into a stored table while minimizing shuffles and rewrites."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.operators.merge import build_upsert_rows, replace_by_key, upsert
from reelhouse.operators.sifting import prefilter_matches
from reelhouse.session import materialize
from reelhouse.sources.store import Transaction, Table


def upsert_batch(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    key: Sequence[str],
    partitions: Collection[str],
    update_columns: Sequence[str] | None = None,
) -> int:
    """Persist the :func:`upsert` of ``batch_df``, whose rows belong to ``partitions``, and return its new key count.

    A batch updates a few rows in nearly every file, so those rows are marked as deleted and the batch is appended.
    This keeps writes proportional to the batch size. The table is rewritten only when too many rows are marked.
    """
    existing_df = txn.read(table)
    existing_partitions = txn.parts(table)
    if not existing_partitions:
        return txn.write_parts(
            table,
            upsert(existing_df, batch_df, key, update_columns),
            replacing=partitions,
        )
    candidates = prefilter_matches(txn.read_placed(table), batch_df, key).suspects
    deletion = txn.strike(table, candidates.join(batch_df, list(key), "left_semi"))
    if not deletion.done:
        txn.replace_parts(table, upsert(existing_df, batch_df, key, update_columns))
        return batch_df.count() - deletion.size
    if update_columns is not None:
        return (
            txn.write_parts(
                table,
                build_upsert_rows(
                    candidates.select(*existing_df.columns),
                    batch_df,
                    key,
                    update_columns,
                ),
            )
            - deletion.size
        )
    # Passing a new partition as `replacing` avoids a sort. Existing partitions must keep their rows.
    return (
        txn.write_parts(
            table,
            batch_df,
            replacing=(
                partitions if set(partitions).isdisjoint(existing_partitions) else ()
            ),
        )
        - deletion.size
    )


def upsert_stored(
    txn: Transaction,
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    touched: DataFrame | None = None,
) -> int:
    """Upsert ``rows`` into a partitioned table, and return the number of existing rows replaced or deleted.

    If given, ``touched`` must include every key in ``rows``; any other keys in it are deleted.

    Matching rows are found first using only the key columns. Only their partitions are rewritten, so new keys
    are simply appended. As long as the matches are small enough to broadcast, no stored text is shuffled.
    """
    if not txn.parts(table):
        txn.write_parts(table, rows)
        return 0
    observation = Observation()
    existing_keys = txn.read(table).selectExpr(*key, f"{table.part} as part")
    matched_keys = existing_keys.join(
        rows if touched is None else touched, list(key), "left_semi"
    )
    matched_keys = materialize(
        matched_keys.observe(
            observation,
            F.count("*").alias("size"),
            F.collect_set("part").alias("parts"),
        )
    )
    affected_partitions = observation.get["parts"]
    affected_df = txn.read(table, affected_partitions)
    txn.drop_parts(table, affected_partitions)
    txn.write_parts(table, replace_by_key(affected_df, matched_keys, rows, key))
    return observation.get["size"]
