"""Warehouse fault injection for recovery testing. The jobs under test run unmodified."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count

from tillhouse.parallel import JobsFailedError
from tillhouse.storage.control import LoadState, HighWaterMark
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


class InjectedFaultError(RuntimeError):
    """A failure deliberately injected by a recovery test."""


@contextmanager
def expecting_fault(kind: type[Exception] = InjectedFaultError) -> Iterator[None]:
    """Suppress errors of type ``kind``, including in parallel jobs. Other failures propagate."""
    try:
        yield
    except kind:
        return
    except JobsFailedError as failure:
        if not all(isinstance(error, kind) for error in failure.errors.values()):
            raise


def inject_watermark_write_failure(warehouse: Warehouse, after: int = 0) -> Warehouse:
    """Return a handle to the same warehouse whose watermark updates fail once ``after`` succeed.

    Affected loads fail after writing their data but before saving their watermark.
    """
    save_counter = count()

    class FaultyLoadState(LoadState):
        def save(
            self,
            table_name: str,
            kind: str,
            watermark: HighWaterMark | None,
            last_run_at: datetime | None,
        ):
            if last_run_at and next(save_counter) >= after:
                raise InjectedFaultError(
                    f"stopped before saving the mark of {table_name}"
                )
            super().save(table_name, kind, watermark, last_run_at)

    faulty_warehouse = Warehouse(
        warehouse.spark, warehouse.root, warehouse.catalog_prefix
    )
    faulty_warehouse.load_state = FaultyLoadState(
        warehouse.spark, warehouse.load_state.path
    )
    return faulty_warehouse


def inject_table_open_failure(
    warehouse: Warehouse, failing_table: tuple[str, str]
) -> Warehouse:
    """Return a handle to the same warehouse that cannot open ``failing_table`` (layer, name)."""

    class FaultyWarehouse(Warehouse):
        def table(self, layer: str, name: str) -> Table:
            if (layer, name) == failing_table:
                raise InjectedFaultError(f"{layer}.{name} cannot be reached")
            return super().table(layer, name)

    return FaultyWarehouse(warehouse.spark, warehouse.root, warehouse.catalog_prefix)
