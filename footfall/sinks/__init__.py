"""Output sinks: stores with atomic commits, a date-partitioned archive, and temporary storage."""
