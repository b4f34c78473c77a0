"""Generic DataFrame operators: filters, joins, windows, rankings and checks."""
