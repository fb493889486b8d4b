"""Table schemas, checked readers, table writers and CSV export."""

from adcredit.sources.schemas import (
    ADS_SCHEMA,
    LEADS_SCHEMA,
    SESSIONS_SCHEMA,
    SchemaMismatchError,
    check_schema,
)
from adcredit.sources.tables import (
    PLATFORM_TABLES,
    read_ads,
    read_lead_opens,
    read_leads,
    read_sessions,
    read_table,
)

__all__ = [
    "ADS_SCHEMA",
    "LEADS_SCHEMA",
    "PLATFORM_TABLES",
    "SESSIONS_SCHEMA",
    "SchemaMismatchError",
    "check_schema",
    "read_ads",
    "read_lead_opens",
    "read_leads",
    "read_sessions",
    "read_table",
]
