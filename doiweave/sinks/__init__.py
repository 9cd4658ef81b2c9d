"""Writers for CSV tables, reject reports and incrementally updated tables."""
