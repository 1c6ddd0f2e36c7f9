"""DataFrame operators of the warehouse.  Each takes and returns DataFrames."""
