"""DataFrame -> DataFrame operators: projection, layout repair, windows, lookups, reshaping."""
