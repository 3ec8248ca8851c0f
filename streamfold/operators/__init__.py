"""DataFrame operators: routing, joins, keyed tables, ordered scans and event time."""
