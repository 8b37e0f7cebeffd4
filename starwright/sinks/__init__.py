"""Table sinks.

* :class:`FolderTable`: a plain Parquet folder, for output that is rebuilt on each run.
* :class:`VersionedTable`: a folder updated through atomic commits, for tables that loads merge into.
* :class:`CatalogTable`: a catalog table that can be queried with SQL, optionally bucketed and sorted.
"""

from starwright.sinks.catalog import CatalogTable, Namespace
from starwright.sinks.commits import superseded_folders
from starwright.sinks.folders import FolderTable, write_quoted_csv
from starwright.sinks.versioned import VersionedTable

Table = FolderTable | VersionedTable | CatalogTable
MergeableTable = VersionedTable | CatalogTable

__all__ = [
    "CatalogTable",
    "FolderTable",
    "MergeableTable",
    "Namespace",
    "Table",
    "VersionedTable",
    "superseded_folders",
    "write_quoted_csv",
]
