"""Input tables: declared schemas and snapshot reads."""

from cartwheel.sources.schemas import SCHEMAS, SchemaMismatch
from cartwheel.sources.tables import TableSet, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "TableSet", "read_table"]
