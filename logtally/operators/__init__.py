"""Table-to-table operators.  Each takes and returns a DataFrame and chains with ``DataFrame.transform``."""
