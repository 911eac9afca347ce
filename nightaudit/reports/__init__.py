"""Business reports over the clean tables: revenue, occupancy, demand, prices and payments."""
