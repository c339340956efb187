"""Relational steps shared by the models: filters, joins, aggregates, ranks."""
