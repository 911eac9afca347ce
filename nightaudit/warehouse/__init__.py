"""Table access for a built warehouse or a folder of raw Parquet extracts."""

from nightaudit.warehouse.layout import Extract, HotelData, Warehouse, open_data

__all__ = ["Extract", "HotelData", "Warehouse", "open_data"]
