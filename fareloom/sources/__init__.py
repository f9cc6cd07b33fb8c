"""Storage layer: schemas, readers and writers."""
