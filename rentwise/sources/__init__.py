"""Reading tables and writing exports."""

from rentwise.sources.tables import RentalTables, register_views

__all__ = ["RentalTables", "register_views"]
