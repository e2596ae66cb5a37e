"""Reading raw tables and writing warehouse tables."""

from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_table", "table_path"]
