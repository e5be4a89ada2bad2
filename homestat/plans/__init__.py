"""Jobs: read the market tables from a data folder and run the operators."""
