"""Pure Python, value-by-value reference implementation of the loader. It shares no code with the library."""
