"""Sources: topic backlogs and store tables as batch or streaming DataFrames."""
