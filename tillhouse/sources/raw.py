"""Source backed by the raw layer, for rebuilding downstream layers without the source database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillhouse.sources.tables import RAW_TABLE_NAMES, Source
from tillhouse.storage.warehouse import BRONZE, Warehouse, business_columns, written_by


@dataclass(frozen=True)
class RawLayer(Source):
    """Reads each raw table at the version pinned in ``versions``, defaulting to the latest."""

    warehouse: Warehouse
    table_names: tuple[str, ...] = RAW_TABLE_NAMES
    versions: Mapping[str, int] = field(default_factory=dict)
    run_id: str | None = None

    def written_by(self, run_id: str) -> RawLayer:
        """Return a source limited to the rows inserted or overwritten by the given run."""
        return replace(self, run_id=run_id)

    def read(self, name: str) -> DataFrame:
        df = self.warehouse.table(BRONZE, name).read(self.versions.get(name))
        return business_columns(
            df.where(written_by(self.run_id)) if self.run_id else df
        )
