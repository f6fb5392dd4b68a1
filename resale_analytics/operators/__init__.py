"""DataFrame-to-DataFrame transforms for the catalog, search and sheet feeds."""
