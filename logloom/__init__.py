"""Normalize raw CDN, firewall, video, API and syslog records into typed tables and build reports from them."""

from logloom.feeds.declaration import CatchAll, Derived, Each, Feed, Field
from logloom.feeds.normalize import normalize
from logloom.plans.logs import Logs
from logloom.session import build_session
from logloom.storage.catalog import publish_tables
from logloom.storage.tables import Layout, Load, Table, Warehouse

__all__ = [
    "CatchAll",
    "Derived",
    "Each",
    "Feed",
    "Field",
    "Layout",
    "Load",
    "Logs",
    "Table",
    "Warehouse",
    "build_session",
    "normalize",
    "publish_tables",
]
