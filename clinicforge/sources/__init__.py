"""Sources and sinks: typed table scans, the price list, JSON bundles, exports and snapshots."""
