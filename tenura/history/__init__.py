"""Customer history: monthly extracts, the change feed, and the tables incrementally maintained from them."""
