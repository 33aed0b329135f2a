"""Writers for stored tables, per-series CSV outputs and per-link folder trees."""
