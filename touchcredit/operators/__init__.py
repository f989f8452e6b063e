"""Table-in, table-out operators of the attribution engine."""
