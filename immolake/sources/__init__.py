"""Input tables, delimited files, the load-based table store, page fetching and downloads."""
