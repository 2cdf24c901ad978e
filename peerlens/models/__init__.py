"""Models fitted on the whole fleet. Each can be saved and applied to new records."""
