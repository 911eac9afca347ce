"""Statistical models built on the cleaned tables.

Each model aggregates the data by hotel, product or feature combination in one or two passes and is fitted on those
aggregates, so training iterations never rescan the bookings.
"""
