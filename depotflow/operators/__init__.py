"""Relational building blocks: filters, joins, aggregations, batching, lookups and checks."""
