"""Output writers. They always write to a new folder and never overwrite or delete data."""
