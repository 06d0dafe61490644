"""General window analytics over any table: group means, ranking and distribution
windows, the latest children of each parent and per-group sorted lists."""
