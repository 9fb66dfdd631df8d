"""Source tables: declared schemas and readers (Parquet, JDBC, in-memory frames)."""

from depotflow.sources.schemas import SOURCE_SCHEMAS
from depotflow.sources.tables import Tables

__all__ = ["SOURCE_SCHEMAS", "Tables"]
