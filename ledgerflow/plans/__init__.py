"""Layer tables and reports composed from the operators."""
