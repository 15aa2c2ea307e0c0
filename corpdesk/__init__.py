"""corpdesk: Spark jobs for a recruitment, staff, sales and supply database.

Reports, views, integrity checks, batch edits and streaming ingests, all written as
DataFrame transformations so that Catalyst plans them and executors run them.
"""

from corpdesk.sources.tables import Database, as_database

__all__ = ["Database", "as_database"]
