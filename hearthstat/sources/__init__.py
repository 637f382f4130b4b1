"""Schema definitions, source file readers and the output table store."""
