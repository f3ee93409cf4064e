"""Reading the raw tables and writing tables for later jobs."""

from firmpulse.sources.raw import RAW_SCHEMAS, load_sources, read_raw
from firmpulse.sources.tables import publish, read_published, work_root

__all__ = ["RAW_SCHEMAS", "load_sources", "read_raw", "publish", "read_published", "work_root"]
