"""Jobs that ingest source files and feeds into warehouse tables."""

from touchledger.loading.csv_loads import (
    csv_schema_inference,
    sessions_csv_read,
    warehouse_setup_load,
    weights_csv_read,
)
from touchledger.loading.merges import (
    conversions_append,
    session_costs_upsert,
    session_sources_upsert,
)
from touchledger.loading.snapshot import source_tables_snapshot

__all__ = [
    "conversions_append",
    "csv_schema_inference",
    "session_costs_upsert",
    "session_sources_upsert",
    "sessions_csv_read",
    "source_tables_snapshot",
    "warehouse_setup_load",
    "weights_csv_read",
]
