"""Jobs that build the product tables, one function per table."""
