"""DataFrame -> DataFrame operators: stock, feeds, loaders, table service, edits."""
