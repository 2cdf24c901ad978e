"""Multi-step jobs that update the store or publish files. All are safe to rerun."""
