"""Payment-default analytics on Spark: warehouse, quality checks, exploration,
models, deliveries and streams over client payment files."""
