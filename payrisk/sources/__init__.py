"""Readers of the delivered files, the analysis CSV and the warehouse catalog."""

from payrisk.sources.files import (
    MissingColumnsError,
    Tables,
    read_clients,
    read_csv_by_name,
    read_deliveries,
    read_payments,
    read_risk_rules,
    read_scheduled,
)
from payrisk.sources.warehouse import Warehouse, database_for

__all__ = [
    "MissingColumnsError",
    "Tables",
    "Warehouse",
    "database_for",
    "read_clients",
    "read_csv_by_name",
    "read_deliveries",
    "read_payments",
    "read_risk_rules",
    "read_scheduled",
]
