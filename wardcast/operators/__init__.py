"""DataFrame -> DataFrame building blocks keyed by series columns."""
