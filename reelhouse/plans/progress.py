"""Track the batches loaded into each layer. Progress is committed with the layer's tables, so both stay consistent."""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum

from reelhouse.model.batches import Batch, batch_ids
from reelhouse.sources.store import Transaction, StoreSnapshot


class Layer(StrEnum):
    """The bronze (raw), silver (validated) and gold (star schema) layers, in load order."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"


class LoadOrderError(RuntimeError):
    """Raised when a load would skip a batch or rewrite history."""


def get_loaded_batches(snapshot: StoreSnapshot, layer: Layer) -> list[Batch]:
    """Return the batches loaded into ``layer``, oldest first."""
    batch_times = snapshot.progress.get(layer, {})
    return sorted(
        Batch(datetime.fromisoformat(timestamp), batch_id)
        for batch_id, timestamp in batch_times.items()
    )


def find_batch(snapshot: StoreSnapshot, batch_id: str) -> Batch | None:
    """Return the bronze batch with this id, or ``None`` if it has not been loaded."""
    return next(
        (
            batch
            for batch in get_loaded_batches(snapshot, Layer.BRONZE)
            if batch.id == batch_id
        ),
        None,
    )


def get_pending_layers(snapshot: StoreSnapshot, batch: Batch) -> list[Layer]:
    """Return the layers remaining in an interrupted load of ``batch``, or all layers for a new or completed batch."""
    return [
        Layer(name)
        for name in snapshot.progress.get("remaining", {}).get(batch.id) or Layer
    ]


def check_no_later_batch(snapshot: StoreSnapshot, batch: Batch) -> None:
    """Raise :class:`LoadOrderError` if silver already contains a later batch, making ``batch`` out of order."""
    if later_batches := [
        other for other in get_loaded_batches(snapshot, Layer.SILVER) if other > batch
    ]:
        raise LoadOrderError(
            f"{batch.id} is older than {batch_ids(later_batches)}, which the warehouse already holds."
        )


def check_gold_up_to_date(snapshot: StoreSnapshot, batches: Sequence[Batch]) -> None:
    """Raise :class:`LoadOrderError` unless gold contains ``batches`` and every batch loaded into silver."""
    if missing := {*batches, *get_loaded_batches(snapshot, Layer.SILVER)} - set(
        get_loaded_batches(snapshot, Layer.GOLD)
    ):
        raise LoadOrderError(
            f"The star layer has not loaded {batch_ids(sorted(missing))}."
        )


def get_rolled_back_ids(snapshot: StoreSnapshot) -> list[str]:
    """Return the ids of rolled-back batches, which remain in bronze but are excluded from silver and gold."""
    return snapshot.progress.get("withdrawn", [])


def record_rollback(txn: Transaction, batch: Batch) -> None:
    """Record that the transaction permanently removes ``batch`` from the silver and gold layers."""
    txn.progress.setdefault("withdrawn", []).append(batch.id)
    for layer in (Layer.SILVER, Layer.GOLD):
        del txn.progress[layer][batch.id]


def mark_batches_complete(txn: Transaction, batches: Sequence[Batch]) -> None:
    """Record that ``batches`` have no pending layers once the transaction commits."""
    txn.progress["remaining"].update(dict.fromkeys(batch_ids(batches), ()))


def register_layer_load(
    txn: Transaction, layer: Layer, batches: Sequence[Batch]
) -> None:
    """Record that the transaction loads ``batches`` into ``layer``, or raise :class:`LoadOrderError`."""
    layers = list(Layer)
    index = layers.index(layer)
    if layer is Layer.BRONZE:
        _check_batch_uniqueness(txn, batches)
    else:
        _check_load_order(txn, layers[index - 1], layer, batches)
    for batch in batches:
        txn.progress.setdefault(layer, {})[batch.id] = batch.at.isoformat()
        txn.progress.setdefault("remaining", {})[batch.id] = layers[index + 1 :]


def _check_batch_uniqueness(snapshot: StoreSnapshot, batches: Sequence[Batch]) -> None:
    all_batches = {*get_loaded_batches(snapshot, Layer.BRONZE), *batches}
    if (
        not len(all_batches)
        == len({batch.id for batch in all_batches})
        == len({batch.at for batch in all_batches})
    ):
        raise LoadOrderError(
            f"One of {batch_ids(batches)} has the id or the time of another batch."
        )


def _check_load_order(
    snapshot: StoreSnapshot, upstream: Layer, layer: Layer, batches: Sequence[Batch]
) -> None:
    """Allow only the next pending batches or a rerun of the layer's latest batch, as merges are order-dependent."""
    latest = get_loaded_batches(snapshot, layer)[-1:]
    upstream_batches = [
        batch
        for batch in get_loaded_batches(snapshot, upstream)
        if batch.id not in get_rolled_back_ids(snapshot)
    ]
    pending_batches = [
        batch for batch in upstream_batches if not latest or batch > latest[0]
    ]
    new_batches = sorted(set(batches) - set(latest))
    if new_batches != pending_batches[: len(new_batches)]:
        raise LoadOrderError(
            f"The {layer} layer cannot load {batch_ids(batches)}: its newest batch is {batch_ids(latest)}, "
            f"and the {upstream} layer has {batch_ids(pending_batches)} waiting."
        )
