"""Jobs and queries: record linking, match analytics, corpus statistics and table operations."""
