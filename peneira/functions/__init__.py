"""Column expressions for individual values, names, paths and types. None of them use Python UDFs."""
