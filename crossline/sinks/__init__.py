"""Writers for the screener's outputs."""
