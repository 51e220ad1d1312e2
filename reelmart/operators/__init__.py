"""Generic DataFrame operators that are independent of the catalog and tolerate data skew."""
