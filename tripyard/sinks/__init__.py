"""Writers: table replace and append, partition swaps, clustered layouts, JDBC export."""
