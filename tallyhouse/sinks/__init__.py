"""Writers for stored tables, CSV exports, rule files and the quarantine."""
