"""Jobs: one function per query, taking (spark, folder of input tables)."""
