"""DataFrame operators. Column names are parameters, so the operators work on any labelled table."""
