"""DataFrame operators. Each processes all sheets and columns in a single query plan of constant size."""
